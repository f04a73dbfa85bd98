"""Data quality check definition and the catalog of checks in a suite."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.checks.metrics import Datasets, Metric, Threshold
from tallyhouse.functions.text import SLUG_TEMPLATE
from tallyhouse.session import create_literal_df


@dataclass(frozen=True)
class Check:
    """A dataset metric and the threshold it must meet (``= 0`` by default).

    ``stage``, ``dimensions``, ``domain`` and ``weight`` are result metadata and do not affect
    evaluation. ``name`` defaults to the rule text.
    """

    dataset: str
    metric: Metric
    threshold: Threshold = Threshold()
    name: str = ""
    job: str = "ingestion"
    stage: str | None = None
    dimensions: tuple[str, ...] = ()
    domain: str | None = None
    weight: int = 1

    def __post_init__(self) -> None:
        if not self.name:
            object.__setattr__(self, "name", self.rule)

    @property
    def rule(self) -> str:
        return f"{self.metric} {self.threshold}"

    @property
    def id(self) -> str:
        """An identifier safe to use as a table or directory name. Check names are not unique."""
        label = self.name
        if label == self.rule:
            # Hash the rule: rules can be long, or differ only in symbols that sanitizing removes.
            label = f"{self.metric.kind} {zlib.crc32(label.encode()):08x}"
        return re.sub(r"\W+", "_", SLUG_TEMPLATE % (self.job, label, self.dataset))

    @property
    def needs(self) -> tuple[str, ...]:
        """The datasets that must be readable to evaluate the check."""
        return (self.dataset, *self.metric.other_datasets)

    def failed_rows(self, datasets: Datasets) -> DataFrame | None:
        """Return the rows that fail the check, or None if the metric has no row-level failures."""
        return self.metric.failed_rows(datasets[self.dataset], datasets, self.threshold)


def check_catalog(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its rule and metadata. Raise ValueError on duplicate IDs."""
    duplicate_ids = [
        key for key, n in Counter(check.id for check in checks).items() if n > 1
    ]
    if duplicate_ids:
        raise ValueError(
            f"checks need distinct names within a dataset: {duplicate_ids}"
        )
    rows = [
        (
            check.id,
            check.dataset,
            check.name,
            check.metric.kind,
            check.metric.column_name,
            check.threshold.operator,
            float(check.threshold.limit),
            check.metric.value_without_rows,
            check.needs,
            check.stage,
            check.dimensions,
            check.domain,
            check.weight,
        )
        for check in checks
    ]
    return create_literal_df(
        spark,
        rows,
        "check_id string, dataset string, check_name string, metric string, column_name string, "
        "operator string, threshold double, value_without_rows double, needs array<string>, "
        "stage string, dimensions array<string>, domain string, weight int",
    )
