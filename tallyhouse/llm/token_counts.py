"""Incrementally maintained token totals by source, language and tokenizer version.

A change record is a ``count_tokens`` row with a ``sign``. All totals are additive, so each batch is
aggregated to one delta per group and added to the stored totals without rescanning the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, zeroifnull

from tallyhouse.llm.arrays import split_batches_by_size
from tallyhouse.llm.tasks import Batches, doc_id, map_batches, text_or_empty
from tallyhouse.llm.tokenizing import BATCH_BYTES, Tokenizer
from tallyhouse.session import create_literal_df
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.workspace import write_table

GROUP = ["source", "lang", "tokenizer_version"]
MEASURES = ["n_docs", "n_tokens", "n_bytes"]

_TOTALS_SCHEMA = ", ".join(
    [*(f"{name} string" for name in GROUP), *(f"{name} long" for name in MEASURES)]
)


class InconsistentBatchError(ValueError):
    """Raised when a batch subtracts counts that were never added. No changes are committed."""


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count tokens and bytes per document, with its id, source, language and tokenizer version."""
    dimension_cols = [col(name).cast("string") for name in ("source", "lang")]
    counts = map_batches(
        docs.select(doc_id(), *dimension_cols, text_or_empty()),
        _count_tokens,
        "doc_id long, source string, lang string, n_tokens long, n_bytes long",
        tokenizer=tokenizer,
    )
    return counts.withColumn("tokenizer_version", lit(tokenizer.version))


def build_inserts(counts: DataFrame) -> DataFrame:
    """Build change records that add these document counts to the totals."""
    return counts.select(*GROUP, "n_tokens", "n_bytes", lit(1).alias("sign"))


def build_deletes(counts: DataFrame) -> DataFrame:
    """Build change records that delete documents. ``counts`` must match the inserted values."""
    return build_inserts(counts).withColumn("sign", lit(-1))


def build_updates(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Build change records that replace counts. A document may also move to another group."""
    return build_deletes(old_counts).unionByName(build_inserts(new_counts))


class TokenRollup:
    """Maintains the warehouse tables ``<area>.totals`` and ``<area>.deltas``.

    A null source or language is a valid grouping key, and null counts are treated as zero. A group
    is removed when its last document is deleted.
    """

    def __init__(self, warehouse: Warehouse, area: str = "tokens"):
        self._warehouse = warehouse
        self._totals = f"{area}.totals"
        self._deltas = f"{area}.deltas"

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Apply a batch atomically. Return False without reading it if its id was already applied.

        Raises ``InconsistentBatchError`` if a total would be negative, or nonzero with no documents.
        """
        step = f"{self._totals}/{batch_id}"
        if self._warehouse.done(step):
            return False
        with self._warehouse.transaction(step) as txn:
            txn.create_table(self._totals, _TOTALS_SCHEMA)
            txn.create_table(self._deltas, f"{_TOTALS_SCHEMA}, batch_id string")
            folder = self._warehouse.new_folder(self._deltas)
            delta_df = write_table(
                _compute_delta(changes).withColumn("batch_id", lit(batch_id)), folder
            )
            txn.attach(self._deltas, [folder])
            merged_df = _sum_measures(
                txn.read(self._totals).unionByName(delta_df.drop("batch_id"))
            )
            txn.replace(
                self._totals, merged_df.filter(greatest(*map(F.abs, MEASURES)) > 0)
            )
            is_invalid = (least(*MEASURES) < 0) | (col("n_docs") == 0)
            if invalid_row := txn.read(self._totals).filter(is_invalid).first():
                raise InconsistentBatchError(
                    f"batch {batch_id} would leave {invalid_row.asDict()}"
                )
        return True

    def totals(self) -> DataFrame:
        """Return ``n_docs``, ``n_tokens`` and ``n_bytes`` per group, as of the latest batch."""
        return self._read(self._totals, _TOTALS_SCHEMA)

    def deltas(self) -> DataFrame:
        """Return the net change per ``batch_id`` and group."""
        return self._read(self._deltas, f"{_TOTALS_SCHEMA}, batch_id string")

    def _read(self, table: str, schema: str) -> DataFrame:
        if self._warehouse.exists(table):
            return self._warehouse.read(table)
        return create_literal_df(self._warehouse.spark, [], schema)


def _compute_delta(changes: DataFrame) -> DataFrame:
    sign = col("sign").cast("long")
    signed_cols = {
        "n_docs": sign,
        **{name: sign * col(name) for name in ("n_tokens", "n_bytes")},
    }
    return _sum_measures(changes.withColumns(signed_cols))


def _sum_measures(df: DataFrame) -> DataFrame:
    return df.groupBy(*GROUP).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in MEASURES)
    )


def _count_tokens(batches: Batches, tokenizer: Tokenizer) -> Batches:
    for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
        _, offsets = tokenizer.encode(batch["text"])
        yield (
            batch.drop_columns("text")
            .append_column("n_tokens", pa.array(np.diff(offsets)))
            .append_column("n_bytes", pc.binary_length(batch["text"]).cast(pa.int64()))
        )
