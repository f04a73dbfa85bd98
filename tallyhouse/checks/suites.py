"""Check suites that the daily run applies to raw datasets and staged marts."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from tallyhouse.checks.check import Check
from tallyhouse.checks.metrics import (
    DuplicateCount,
    FailedRows,
    FailedRowsQuery,
    Freshness,
    InvalidCount,
    Metric,
    MinValue,
    MissingCount,
    OrphanCount,
    RowCount,
    Threshold,
)

ZERO = Threshold("=", 0)
POSITIVE = Threshold(">", 0)
NOT_NEGATIVE = Threshold(">=", 0)
UNDER_A_DAY = Threshold("<", 24 * 60 * 60)

# Legacy rule for "Shipment Late". Despite the name, it selects early shipments. It is retained to
# keep results comparable; operators.sales.shipping_timeliness measures actual lateness.
SHIPMENT_RULE = "shipped_date < required_date"

# SQL conditions that identify invalid order items.
ITEM_RULES = {
    "quantity_not_positive": "quantity <= 0",
    "negative_price": "list_price < 0",
    "discount_out_of_range": "discount < 0 OR discount > 1",
}


def _make_raw_check(
    dataset: str,
    name: str,
    metric: Metric,
    dimension: str,
    domain: str,
    weight: int,
    threshold: Threshold = ZERO,
) -> Check:
    labels = dict(
        stage="Pre-ingestion", dimensions=(dimension,), domain=domain, weight=weight
    )
    return Check(dataset, metric, threshold, name, **labels)


_UNKNOWN_STORES = OrphanCount("store_id", "stores", "store_id")
_UNKNOWN_PRODUCTS = OrphanCount("product_id", "products", "product_id")
_MIN_STOCK = MinValue("quantity")
_SHIPMENTS = FailedRowsQuery(
    f"SELECT order_id AS failed_orders FROM store_orders WHERE {SHIPMENT_RULE}"
)

# Dataset, name, metric, quality dimension, domain, weight and threshold of each raw check.
RAW_CHECKS = (
    _make_raw_check(
        "brands",
        "Invalid row count",
        RowCount(),
        "Completeness",
        "Product",
        3,
        POSITIVE,
    ),
    _make_raw_check(
        "brands",
        "Brand must have ID",
        MissingCount("brand_id"),
        "Completeness",
        "Product",
        1,
    ),
    _make_raw_check(
        "brands",
        "Unique brand",
        DuplicateCount("brand_name"),
        "Completeness",
        "Product",
        1,
    ),
    _make_raw_check(
        "stores",
        "Invalid row count",
        RowCount(),
        "Completeness",
        "Location",
        3,
        POSITIVE,
    ),
    _make_raw_check(
        "stores",
        "Store must have ID",
        MissingCount("store_id"),
        "Completeness",
        "Location",
        2,
    ),
    _make_raw_check(
        "stores",
        "Email validity",
        InvalidCount("email", "email"),
        "Validity",
        "Location",
        1,
    ),
    _make_raw_check(
        "stores",
        "Phone number validity",
        InvalidCount("phone", "phone"),
        "Validity",
        "Location",
        1,
    ),
    _make_raw_check(
        "stocks", "Row count", RowCount(), "Completeness", "Product", 3, POSITIVE
    ),
    _make_raw_check(
        "stocks", "Cross check Store ID", _UNKNOWN_STORES, "Consistency", "Product", 2
    ),
    _make_raw_check(
        "stocks",
        "Cross check Product ID",
        _UNKNOWN_PRODUCTS,
        "Consistency",
        "Product",
        2,
    ),
    _make_raw_check(
        "stocks",
        "No negative quantities",
        _MIN_STOCK,
        "Validity",
        "Product",
        2,
        NOT_NEGATIVE,
    ),
    _make_raw_check(
        "products", "Row count", RowCount(), "Completeness", "Product", 3, POSITIVE
    ),
    _make_raw_check(
        "customers",
        "Missing phone number",
        MissingCount("phone"),
        "Completeness",
        "Product",
        1,
    ),
    _make_raw_check(
        "store_orders", "Shipment Late", _SHIPMENTS, "Timeliness", "Transaction", 3
    ),
)

# RAW_CHECKS with the shipment query replaced by a predicate, so it can be evaluated per delivery.
DELIVERY_CHECKS = tuple(
    (
        replace(check, metric=FailedRows(SHIPMENT_RULE))
        if check.metric is _SHIPMENTS
        else check
    )
    for check in RAW_CHECKS
)

# The main row-level check for each dataset, used to validate streaming records.
RECORD_CHECKS = tuple(
    check
    for check in DELIVERY_CHECKS
    if isinstance(check.metric, (MissingCount, MinValue, FailedRows))
)

CHECKED_DATASETS = tuple(dict.fromkeys(check.dataset for check in RAW_CHECKS))


def raw_check(dataset: str, name: str) -> Check:
    """Look up a check in ``RAW_CHECKS`` by dataset and name."""
    return {(check.dataset, check.name): check for check in RAW_CHECKS}[dataset, name]


def mart_checks(mart: str, primary_key: str) -> tuple[Check, ...]:
    """Return a mart's pre-publish checks: non-empty, unique non-null key and no negative sales."""
    rules = {
        "row_count": (RowCount(), POSITIVE),
        "missing_key": (MissingCount(primary_key), ZERO),
        "duplicate_key": (DuplicateCount(primary_key), ZERO),
        "min_total_sales": (MinValue("total_sales"), NOT_NEGATIVE),
    }
    return tuple(
        Check(mart, metric, threshold, name, job="staging", stage="Staging")
        for name, (metric, threshold) in rules.items()
    )


def loaded_table_checks(as_of: datetime) -> tuple[Check, ...]:
    """Return post-ingestion checks that complement ``RAW_CHECKS``.

    These cover order freshness and the validity of orders, order items, categories and staff.
    """
    rules = [
        ("store_orders", "fresh_orders", Freshness("order_date", as_of), UNDER_A_DAY),
        (
            "store_orders",
            "shipped_before_placed",
            FailedRows("shipped_date < order_date"),
            ZERO,
        ),
        *[
            ("order_items", name, FailedRows(rule), ZERO)
            for name, rule in ITEM_RULES.items()
        ],
        (
            "order_items",
            "known_order",
            OrphanCount("order_id", "store_orders", "order_id"),
            ZERO,
        ),
        ("categories", "unique_name", DuplicateCount("category_name"), ZERO),
        ("staffs", "valid_email", InvalidCount("email", "email"), ZERO),
        (
            "staffs",
            "known_manager",
            OrphanCount("manager_id", "staffs", "staff_id"),
            ZERO,
        ),
    ]
    return tuple(
        Check(dataset, metric, threshold, name, job="warehouse", stage="Post-ingestion")
        for dataset, name, metric, threshold in rules
    )
