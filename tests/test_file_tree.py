"""Tests for listing and reading folders of saved pages, using synthetic files."""

from pathlib import Path

from tallyhouse.plans.backlog import Backlog
from tallyhouse.sources.files import uri_to_path
from tallyhouse.sources.pages import PAGE_COLUMNS, read_page_files
from tests.comparison import to_multiset

EXPORT_FOLDER = "2025-01-01T09-00-00"


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def test_task_count_does_not_scale_with_account_folders(spark, tmp_path):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def get_max_stage_tasks(num_accounts: int) -> int:
        files = {
            f"{EXPORT_FOLDER}/{i}/0_{i}.json": b"%d" % i for i in range(num_accounts)
        }
        folder = write_files(tmp_path / str(num_accounts), files)
        sc.setLocalProperty("spark.jobGroup.id", folder)
        try:
            actual = to_multiset(
                read_page_files(spark, folder).select("account_id", "body")
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert actual == to_multiset((i, str(i)) for i in range(num_accounts))
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(folder))
        stages = [tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds]
        return max(stage.numTasks for stage in stages if stage)

    assert get_max_stage_tasks(800) < 2 * get_max_stage_tasks(200)


def test_reads_same_files_as_spark_binary_file_reader(spark, tmp_path):
    names = [
        "top.json",
        "a/b/c/d/e/deep.json",
        "a b/ü%41+#.json",
        "_k=v/x.json",
        "d.json/x.json",
    ]
    names += [
        "_temporary/x.json",
        "a/.x.json",
        "a/_x.json",
        "a/x.json._COPYING_",
        "a/x.JSON",
    ]
    files = {name: name.encode() for name in names} | {
        "empty.json": b"",
        "raw.json": b"\xff\0",
    }
    files |= {f"large/{i}.json": b"%d" % i * 5_000_000 for i in range(3)}
    folder = write_files(tmp_path / "säved %20 pages", files)

    actual_df = read_page_files(spark, folder).selectExpr("path", "md5(binary(body))")
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.json")
    expected_df = reader.load(folder, "binaryFile").selectExpr(
        "_metadata.file_path", "md5(content)"
    )
    actual, expected = (
        to_multiset((uri_to_path(uri), md5) for uri, md5 in df.collect())
        for df in (actual_df, expected_df)
    )
    assert actual == expected and len(actual) == 9


def test_previously_processed_files_are_not_reopened(spark, warehouse, tmp_path):
    old_file = f"{EXPORT_FOLDER}/1/0_1.json"
    new_files = [f"{EXPORT_FOLDER}/1/1_2.json", f"{EXPORT_FOLDER}/1/2_3.json"]
    pages = read_page_files(spark, write_files(tmp_path / "saved", {old_file: b"old"}))
    backlog = Backlog(warehouse, ["ledger"], pages.select(*PAGE_COLUMNS), "exported_at")
    with backlog.taking(backlog.periods):
        pass

    pages = read_page_files(
        spark, write_files(tmp_path / "saved", dict.fromkeys(new_files, b"new"))
    )
    (tmp_path / "saved" / old_file).unlink()
    backlog = Backlog(warehouse, ["ledger"], pages.select(*PAGE_COLUMNS), "exported_at")
    assert to_multiset(backlog.rows_of(pages).select("page_id", "body")) == to_multiset(
        [(2, "new"), (3, "new")]
    )


def test_reads_from_hadoop_only_file_system(spark, tmp_path):
    write_files(tmp_path, {f"{EXPORT_FOLDER}/7/0_1.json": b"{}"})
    mount_key = "fs.viewfs.mounttable.pages.link./saved"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    pages = read_page_files(spark, "viewfs://pages/saved")
    assert pages.select("account_id", "body").collect() == [(7, "{}")]
