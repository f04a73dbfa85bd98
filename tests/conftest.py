"""Shared fixtures for the Spark session, source table directories and fault injection."""

from __future__ import annotations

import itertools
import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tallyhouse.schemas import SOURCE_SCHEMAS
from tallyhouse.session import build_session, create_literal_df
from tallyhouse.sources.files import Files
from tallyhouse.sources.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_tables, write_table


class SimulatedInterruption(Exception):
    """Raised to interrupt a job deliberately in a test."""


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # A zone with daylight saving exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ui.retainedExecutions": "10",
            # Test jobs are too small to benefit from the JVM's optimising JIT or concurrent GC.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseSerialGC"
            ),
            "spark.driver.memory": "2g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(data_root, tmp_path_factory) -> dict[str, str]:
    """Source table directories: the ``small``, ``medium`` and ``dirty`` samples, ``odd`` (edge
    cases) and ``empty``.

    The dirty sample contains nulls and duplicates. It is optional and falls back to ``small``.
    """
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    for name, rows in generate_edge_case_tables(seed=1).items():
        write_table(edge_case_dir, name, rows)
        write_table(empty_dir, name, [])
    sample_dirs = {"small": data_root / "sf0.001", "medium": data_root / "sf0.01"}
    sample_dirs["dirty"] = (
        data_root / "odd" if (data_root / "odd").is_dir() else sample_dirs["small"]
    )
    return {
        kind: str(path)
        for kind, path in {
            **sample_dirs,
            "odd": edge_case_dir,
            "empty": empty_dir,
        }.items()
    }


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema (DDL or source table name) and rows."""
    return lambda schema, rows: create_literal_df(
        spark, rows, SOURCE_SCHEMAS.get(schema, schema)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def stop_at_commit():
    """Inject and expect a failure just before a block's n-th commit, after its data is written."""

    @contextmanager
    def interrupt_before_commit(commit_number: int):
        original_publish = Files.publish_text
        commit_counter = itertools.count(1)

        def publish_or_raise(files, path, text):
            if next(commit_counter) == commit_number:
                raise SimulatedInterruption
            original_publish(files, path, text)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            SimulatedInterruption
        ):
            patch.setattr(Files, "publish_text", publish_or_raise)
            yield

    return interrupt_before_commit
