"""Predefined queries that take ``(spark, folder)`` and apply one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    raise_error,
    sha2,
    size,
    when,
)

from tallyhouse.llm import toxicity
from tallyhouse.llm.decontamination import measure_contamination
from tallyhouse.llm.html_extraction import extract_articles
from tallyhouse.llm.licences import scan_licences
from tallyhouse.llm.near_duplicates import cluster_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.phrase_index import PhraseIndex
from tallyhouse.llm.quality import evaluate_quality
from tallyhouse.llm.repeats import find_repeats
from tallyhouse.llm.tokenizing import Tokenizer
from tallyhouse.llm.warc import PAGE_ID_HEADER, read_warc, write_warc
from tallyhouse.operators.keyed import lookup
from tallyhouse.queries.support import FIXED_RUN_TIME
from tallyhouse.session import new_temp_path
from tallyhouse.sources.tables import table_path
from tallyhouse.sources.workspace import keep


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the third held out from training. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_lexicon(docs: DataFrame, folder: str) -> toxicity.Lexicon:
    """Train a toxicity lexicon on ``docs`` and the labels in ``folder``, excluding the holdout."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return toxicity.learn_lexicon(
        docs.filter(~is_held_out()), labels.filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity ``score``, ``predicted`` label and ``held_out`` flag."""
    docs = read_table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, train_lexicon(docs, folder)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "n_hits",
        "n_words",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark and summarize its matches."""
    index = PhraseIndex.build(
        read_table(spark, folder, "documents"), new_temp_path(spark)
    )
    return measure_contamination(index, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    articles = extract_articles(read_table(spark, folder, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def quality_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main statistics and whether it passes the quality rules."""
    return evaluate_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC and read back each record's metadata. Raise on a corrupt record."""
    archive_path = new_temp_path(spark)
    write_warc(read_table(spark, folder, "pages"), archive_path, FIXED_RUN_TIME)
    record_type = when(col("error").isNull(), col("record_type"))
    records = keep(
        read_warc(spark, archive_path, with_payload=False).select(
            col("headers")[PAGE_ID_HEADER].cast("long").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            record_type.otherwise(raise_error(col("error"))).alias("record_type"),
            coalesce("refers_to", "record_id").alias("response_id"),
        )
    )
    responses = records.filter(col("record_type") == "response")
    response_pages = responses.groupBy("response_id").agg(
        F.max("page_id").alias("response")
    )
    return lookup(records, response_pages, "response_id").select(
        *records.columns[:-1],
        when(col("record_type") == "revisit", col("response")).alias("refers_to"),
    )


def packed_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    chunks = pack_documents(
        read_table(spark, folder, "documents"), Tokenizer.load(spark)
    )
    return with_checksums(chunks).drop("token_ids")


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed chunk's token ids."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the known licences that each document grants."""
    return scan_licences(read_table(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in duplicate 200-byte substrings and hash the remaining bytes."""
    return find_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))
