"""Predict a product's category from its name, brand and price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    floor,
    lit,
    log2,
    lower,
    min_by,
    regexp_extract_all,
    sort_array,
    struct,
    upper,
)

from tallyhouse.operators.keyed import lookup

# Pseudo-count added to each feature's total to down-weight rare features.
VOTE_SMOOTHING = 5


def predict_categories(training_df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``predicted_category_id`` to ``products``, using the labelled rows of ``training_df``.

    Each feature votes for a category with the squared share of its products in that category, so
    one discriminative feature outweighs many weak ones. Votes stay in a DataFrame of observed
    feature-category pairs, so neither the vocabulary nor the categories need to fit in memory.
    Products with only unseen features fall back to the most common category.
    """
    labelled = training_df.dropna(subset="category_id")
    category_counts = labelled.groupBy("category_id").count()
    default_category = category_counts.agg(_top_category_by("count")).first()[0]

    pairs = labelled.select("category_id", explode(_extract_features()).alias("clue"))
    pair_counts = pairs.groupBy("clue", "category_id").count()
    feature_counts = pair_counts.groupBy("clue").agg(F.sum("count").alias("anywhere"))
    share = col("count") / (col("anywhere") + VOTE_SMOOTHING)
    # Decimal sums are order-independent, which keeps ties deterministic across reruns.
    votes = pair_counts.join(feature_counts, "clue").select(
        "clue", "category_id", (share * share).cast("decimal(8,7)").alias("vote")
    )

    featurised = products.withColumn("clues", _extract_features())
    exploded_features = (
        featurised.select("clues").distinct().withColumn("clue", explode("clues"))
    )
    top_categories = (
        lookup(exploded_features, votes, "clue", "inner")
        .groupBy("clues", "category_id")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("clues")
        .agg(_top_category_by("votes").alias("winner"))
    )
    prediction = coalesce("winner", lit(default_category)).alias(
        "predicted_category_id"
    )
    return lookup(featurised, top_categories, "clues").select(
        *products.columns, prediction
    )


def _top_category_by(score_column: str) -> Column:
    return min_by("category_id", struct(-col(score_column), "category_id"))


def _extract_features() -> Column:
    """Return a product's lower-cased name tokens, brand and log2 price bucket."""
    normalised_name = lower(upper(coalesce("product_name", lit(""))))
    tokens = regexp_extract_all(normalised_name, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    tags = array(
        concat(lit("brand:"), "brand_id"),
        concat(lit("price:"), floor(log2("list_price"))),
    )
    return sort_array(array_union(tokens, array_compact(tags)))
