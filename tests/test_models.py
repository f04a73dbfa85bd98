"""ML model tests: holdout accuracy, data leakage and degenerate input."""

import codecs
import math
import string
from bisect import bisect_left, bisect_right
from datetime import date
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit, translate, upper

from tallyhouse.checks.scan import run_checks
from tallyhouse.models.late_shipments import fit_late_shipments
from tallyhouse.models.order_volume import order_volume_bands
from tallyhouse.models.product_categories import predict_categories
from tallyhouse.models.suggestions import suggest_checks
from tallyhouse.queries import estimates
from tallyhouse.schemas import PRIMARY_KEYS
from tallyhouse.sources.tables import scan_tables, table_scan
from tests.comparison import assert_matches_sql, to_multiset

HOLDOUT_ORDERS_SQL = """
    SELECT order_id, store_id, order_date, required_date, shipped_date > required_date AS late
    FROM store_orders WHERE order_date >= '2024-07-01' AND late IS NOT NULL"""
PRODUCTS_TO_CLASSIFY_SQL = """
    SELECT product_id, product_name, category_id FROM products
    WHERE category_id IS NULL OR model_year IS NULL OR model_year >= 2024"""


def test_late_shipment_model_auc_and_calibration_on_holdout(spark, folders):
    rows = estimates.late_shipment_model(spark, folders["medium"]).collect()
    on_time = sorted(row.late_probability for row in rows if not row.late)
    late = [row.late_probability for row in rows if row.late]
    mean_rank = mean(
        (bisect_left(on_time, p) + bisect_right(on_time, p)) / 2 for p in late
    )
    assert mean_rank / len(on_time) >= 0.8
    assert mean(on_time + late) == pytest.approx(len(late) / len(rows), abs=0.05)


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
def test_every_holdout_order_is_scored(spark, folders, tables):
    scored = estimates.late_shipment_model(spark, folders[tables])
    assert_matches_sql(
        scored.drop("late_probability"), folders[tables], HOLDOUT_ORDERS_SQL
    )
    assert all(0 <= row.late_probability <= 1 for row in scored.collect())


@pytest.mark.parametrize(
    "history, expected",
    [
        ([], 0.5),
        ([(1, 9)], 1),
        ([(1, 2)], 0),
        ([(1, 2), (1, 9)], 0.5),
        ([(1, 2), (2, 9)] * 50, 0.5),
    ],
)
def test_unseen_store_falls_back_to_overall_late_rate(frame, history, expected):
    schema = "store_id bigint, order_date date, required_date date"
    dates = (date(2024, 1, 1), date(2024, 1, 5))
    train_rows = [
        (store, *dates, date(2024, 1, ship_day)) for store, ship_day in history
    ]
    model = fit_late_shipments(frame(f"{schema}, shipped_date date", train_rows))
    scored = model.predict(frame(schema, [(None, *dates), (99, *dates)])).collect()
    assert [row.late_probability for row in scored] == pytest.approx(
        [expected] * 2, abs=0.01
    )


def test_volume_bands_beat_mean_baseline_without_leakage(spark, folders):
    orders = table_scan(spark, folders["medium"], "store_orders")
    train_df = orders.filter("order_date BETWEEN '2023-01-01' AND '2024-09-30'")
    baseline = train_df.count() / (date(2024, 10, 1) - date(2023, 1, 1)).days
    days = sorted(estimates.order_volume_bands(spark, folders["medium"]).collect())

    mae = mean(abs(day.actual_rows - day.expected_rows) for day in days)
    assert mae <= 0.85 * mean(abs(day.actual_rows - baseline) for day in days)
    assert mean(day.anomalous for day in days) <= 0.2
    mean_width = mean(day.upper_bound - day.lower_bound for day in days)
    assert mean_width <= 1.6 * mean(day.expected_rows for day in days)

    train_only_days = sorted(
        order_volume_bands(train_df, **estimates.VOLUME_DAYS).collect()
    )
    for day, train_only_day in zip(days, train_only_days, strict=True):
        assert day[2:5] == pytest.approx(train_only_day[2:5])


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
def test_volume_band_bounds_are_ordered(spark, folders, tables):
    days = estimates.order_volume_bands(spark, folders[tables]).collect()
    assert len(days) == 92
    for day in days:
        assert 0 <= day.lower_bound <= day.expected_rows <= day.upper_bound < math.inf
        assert day.anomalous != (day.lower_bound <= day.actual_rows <= day.upper_bound)


def test_category_prediction_accuracy_on_new_products(spark, folders):
    df = estimates.fill_product_categories(spark, folders["medium"]).dropna(
        subset="category_id"
    )
    assert (
        mean(row.category_id == row.predicted_category_id for row in df.collect())
        >= 0.7
    )


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_every_product_to_classify_is_returned(spark, folders, tables):
    filled = estimates.fill_product_categories(spark, folders[tables])
    assert_matches_sql(
        filled.drop("predicted_category_id"), folders[tables], PRODUCTS_TO_CLASSIFY_SQL
    )


def test_category_predictions_ignore_case_and_existing_label(spark, frame, folders):
    train_df = table_scan(spark, folders["small"], "products")
    products = train_df.union(frame("products", [(None,) * 6]))
    altered = products.withColumns(
        {"product_name": upper("product_name"), "category_id": lit(0)}
    )
    predictions, altered_predictions = (
        to_multiset(
            predict_categories(train_df, df).select(
                "product_id", "predicted_category_id"
            )
        )
        for df in (products, altered)
    )
    assert predictions == altered_predictions
    train_labels = {row.category_id for row in train_df.collect()} - {None}
    assert {category for _, category in predictions} <= train_labels
    assert (
        predict_categories(train_df.limit(0), products).first().predicted_category_id
        is None
    )


def test_suggested_checks_pass_on_source_data_and_detect_corruption(spark, folders):
    tables = scan_tables(spark, folders["small"], ["order_items", "products", "staffs"])
    checks = [suggestion.check for suggestion in suggest_checks(tables, PRIMARY_KEYS)]
    names = {(check.dataset, check.name) for check in checks}
    assert ("order_items", "order_item_id is unique") in names
    assert ("staffs", "email is a valid email") in names
    assert (
        not {
            ("order_items", "order_id is unique"),
            ("staffs", "email is a valid phone"),
        }
        & names
    )
    assert run_checks(spark, tables, checks).filter("outcome <> 'pass'").collect() == []

    negated_columns = {"quantity": -col("quantity"), "product_id": -col("product_id")}
    corrupted = {
        **tables,
        "order_items": tables["order_items"].withColumns(negated_columns),
    }
    failed = (
        run_checks(spark, corrupted, checks)
        .filter("outcome <> 'pass'")
        .select("check_name")
    )
    assert to_multiset(failed) == to_multiset(
        [("quantity is not negative",), ("product_id exists in products",)]
    )


def test_suggestions_generalize_and_include_composite_and_self_referencing_keys(
    spark, folders
):
    tables = scan_tables(spark, folders["small"], ["customers", "staffs", "stocks"])
    checks = [suggestion.check for suggestion in suggest_checks(tables, PRIMARY_KEYS)]
    assert {"manager_id exists in staffs", "store_id, product_id is unique"} <= {
        check.name for check in checks
    }

    def add_synthetic_rows(df):
        """Double the table with rows of equal quality: new IDs, new strings in the same format."""
        chars = string.ascii_letters + string.digits
        cipher = codecs.encode(string.ascii_letters, "rot13") + string.digits[::-1]
        ids = {name: col(name) + 10**15 for name in df.columns if name.endswith("_id")}
        str_cols = [name for name, dtype in df.dtypes if dtype == "string"]
        new_df = df.withColumns(
            ids | {name: translate(name, chars, cipher) for name in str_cols}
        )
        return df.union(new_df)

    doubled = {name: add_synthetic_rows(df) for name, df in tables.items()}
    assert (
        run_checks(spark, doubled, checks).filter("outcome <> 'pass'").collect() == []
    )


def test_suggestions_cover_all_datasets_and_skip_empty_tables(spark, folders):
    rows = estimates.suggest_checks(spark, folders["small"]).collect()
    assert len({row.dataset for row in rows}) == 9
    assert not any(
        row.already_declared for row in rows if row.dataset in ("staffs", "categories")
    )
    assert estimates.suggest_checks(spark, folders["empty"]).collect() == []
