"""Detect and drop documents that contain benchmark text, using a ``PhraseIndex``.

A benchmark has ``item_id`` and ``text`` columns. Rows with the same id form one item, and an item
with no words matches nothing. An item with a null id still marks documents as contaminated, but is
excluded from item lists and counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    flatten,
    greatest,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from tallyhouse.llm.phrase_index import PhraseIndex
from tallyhouse.llm.tasks import wrap_rows_with_key
from tallyhouse.operators.keyed import lookup
from tallyhouse.sources.workspace import keep, workspace


def measure_contamination(
    index: PhraseIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and sorted matching ``item_ids`` per indexed document.

    ``n_hit`` counts the words covered by any match. See ``PhraseIndex.search`` for matching rules.
    """
    match_stats = (
        _find_benchmark_matches(index, benchmark, window, slop)
        .groupBy("key")
        .agg(
            _count_covered_positions(flatten(collect_set("spans"))).alias("n_hit"),
            sort_array(collect_set("query_id")).alias("item_ids"),
        )
    )
    return lookup(index.documents(), match_stats, "key").select(
        "doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that contain any benchmark phrase, using a temporary index."""
    with workspace(docs.sparkSession) as work:
        index = PhraseIndex.build(docs, work.new_path())
        contaminated = keep(
            _find_benchmark_matches(index, benchmark, window, slop)
            .select("key")
            .distinct()
        )
    return (
        wrap_rows_with_key(docs).join(contaminated, "key", "left_anti").select("row.*")
    )


def _find_benchmark_matches(
    index: PhraseIndex, benchmark: DataFrame, window: int, slop: int
) -> DataFrame:
    return index.search(
        benchmark.select(col("item_id").alias("query_id"), "text"), window, slop
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span."""

    def make_state(count: Column, max_end: Column) -> Column:
        return struct(
            count.cast("long").alias("count"), max_end.cast("long").alias("reach")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        return make_state(
            acc["count"] + max_end - greatest(acc["reach"], span["start"]), max_end
        )

    return aggregate(
        sort_array(spans),
        make_state(lit(0), lit(0)),
        merge_span,
        lambda acc: acc["count"],
    )
