"""Cluster near-duplicates using weighted MinHash LSH, verifying candidates by exact similarity.

A cluster is a connected component of the verified pairs. To avoid enumerating all pairs in a bucket:

1. Compare each member with the bucket's most representative text. This resolves most buckets.
2. A bucket that still spans several clusters contains texts that are similar but below the
   threshold. Split it into sub-buckets by how members differ from the centre of its largest cluster.
3. In each sub-bucket, compare a few *pivots* with the members outside their own cluster, then remove
   the pivots. Repeat until the remaining members belong to one cluster.

A pair is skipped only if its texts are already connected or their weights bound the similarity below
the threshold, so no connection is lost relative to an all-pairs comparison within the bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    lpad,
    make_valid_utf8,
    pmod,
    sqrt,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.shingle_vectors import differences_from_centres, similar_pairs
from tallyhouse.llm.tasks import digest, doc_id, map_batches, text_or_empty
from tallyhouse.llm.weighted_minhash import SimilarityConfig, sketch_texts
from tallyhouse.operators.keyed import lookup
from tallyhouse.sources.workspace import Workspace, keep, workspace

# The number of pivots sampled per bucket grows by this factor on each pass.
_PIVOT_GROWTH = 32
_PART_MEMBER = ["bucket", "node", "need", "reach"]


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its cluster's smallest id (``class_id``) and ``class_size``.

    Identical texts always share a cluster, with null treated as empty. A text with no words matches
    only its exact duplicates. ``class_id`` is null only if every id in the cluster is null.
    """
    with workspace(docs.sparkSession) as work:
        members = _assign_clusters(work, docs, similarity)
        clusters = members.groupBy("class").agg(
            F.min("doc_id").alias("class_id"), count("*").alias("class_size")
        )
        return keep(
            lookup(members, clusters, "class").select(
                "doc_id", "class_id", "class_size"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per cluster, keeping the smallest id (nulls last).

    Ties on id are broken by text hash. If both are equal, an arbitrary one of the tied rows is
    kept.
    """
    with workspace(docs.sparkSession) as work:
        row_counts = (
            _assign_clusters(work, docs, similarity)
            .groupBy("class", "doc_id", "digest")
            .count()
        )
        sort_key = struct(
            col("doc_id").isNull().alias("unnamed"), "doc_id", "digest", "count"
        )
        representatives = keep(
            row_counts.groupBy("class").agg(F.min(sort_key).alias("it")).select("it.*")
        )
    rows = docs.select(doc_id(), _text_digest(), struct("*").alias("row"))

    def get_matching_rows(keys: DataFrame) -> DataFrame:
        return lookup(rows, keys, ["doc_id", "digest"], "left_semi", null_safe=True)

    deduplicated = get_matching_rows(representatives.filter(col("count") == 1))
    duplicate_keys = representatives.filter(col("count") > 1)
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            get_matching_rows(duplicate_keys).dropDuplicates(["digest"])
        )
    return deduplicated.select("row.*")


def _text_digest() -> Column:
    return digest(text_or_empty()).alias("digest")


def _assign_clusters(
    work: Workspace, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's id, text ``digest`` and cluster key (``class``)."""
    texts = docs.select(text_or_empty()).distinct()
    valid_text = make_valid_utf8("text").alias("text")
    sketches = sketch_texts(work, texts.select(_text_digest(), valid_text), similarity)
    # Nodes sort by shingle rarity, so the smallest node in a bucket or cluster is its centre.
    rank = (sqrt("rarity") * 0xFFFF).cast("int")
    node = concat(unhex(lpad(F.hex(rank), 4, "0")), col("digest"))
    roots = _find_components(
        work, sketches.withColumn("node", node), similarity.threshold
    )
    digests = roots.select(
        *(substring(endpoint, 3, 16) for endpoint in ("node", "root"))
    )
    members = docs.select(doc_id(), _text_digest()).join(
        digests.toDF("digest", "class"), "digest", "left"
    )
    return work.store(members.withColumn("class", coalesce("class", "digest")))


def _find_components(
    work: Workspace, sketches: DataFrame, threshold: float
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is connected to a smaller node."""
    members = sketches.select(
        "node", "shared", "private", explode("buckets").alias("bucket")
    )
    buckets = (
        members.groupBy("bucket")
        .agg(
            F.min("node").alias("pivot"),
            F.min("private").alias("least"),
            count("*").alias("size"),
        )
        .filter(col("size") > 1)
    )
    # Upper bound: assume a match has all the member's shared weight and the minimum private weight.
    max_similarity = col("shared") / (col("shared") + col("private") + col("least"))
    members = work.store(
        lookup(members, buckets, "bucket", "inner")
        .filter((col("node") != col("pivot")) & (max_similarity >= threshold))
        .select("bucket", "node", "pivot")
    )
    roots = connected_components(
        work, _verify_candidate_pairs(work, members, sketches, threshold)
    )
    if (
        unresolved := _find_unresolved_members(work, members.drop("pivot"), roots)
    ).isEmpty():
        return roots

    def merge_components(edges: DataFrame) -> DataFrame:
        return (
            roots
            if edges.isEmpty()
            else connected_components(work, roots.unionByName(edges))
        )

    differences = _compute_centre_differences(work, unresolved, sketches, threshold)
    endpoints = [
        greatest("node", "root").alias("node"),
        least("node", "root").alias("root"),
    ]
    roots = merge_components(differences.filter(isnull("bucket")).select(*endpoints))
    bucket_minimums = differences.groupBy("bucket").agg(F.min("need").alias("least"))
    members = lookup(differences, bucket_minimums, "bucket", "inner").filter(
        "reach >= need + least"
    )
    pivot_quota = 1
    while not (
        members := _find_unresolved_members(work, members.select(*_PART_MEMBER), roots)
    ).isEmpty():
        pivot_quota *= _PIVOT_GROWTH
        is_sampled = (
            pmod(xxhash64("node", lit(pivot_quota)), col("outsiders")) < pivot_quota
        )
        is_pivot = (col("root") != col("largest")) & is_sampled
        roots = merge_components(
            _verify_candidate_pairs(
                work, _pivot_pairs(members, is_pivot), sketches, threshold
            )
        )
        members = members.filter(~is_pivot & (col("outsiders") > pivot_quota))
    return roots


def _find_unresolved_members(
    work: Workspace, members: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the members of buckets that span multiple clusters.

    Each row includes the member's ``root``, the root of the bucket's ``largest`` cluster, and the
    number of members outside that cluster (``outsiders``).
    """
    if members.isEmpty():
        return members
    members = members.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    unresolved_buckets = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "root"))["root"].alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter(col("outsiders") > 0)
    )
    return work.store(lookup(members, unresolved_buckets, "bucket", "inner"))


def _compute_centre_differences(
    work: Workspace, unresolved: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    """Run ``differences_from_centres`` on unresolved members, once per distinct member-centre pair."""
    is_outsider = (col("root") != col("largest")).alias("is_outsider")
    pairs = unresolved.select(
        "node", col("largest").alias("root"), is_outsider
    ).distinct()
    schema = "node binary, root binary, bucket long, need double, reach long"
    vector_pairs = _with_vectors(pairs, sketches, "holders")
    return work.store(
        map_batches(vector_pairs, differences_from_centres, schema, threshold=threshold)
    )


def _pivot_pairs(members: DataFrame, is_pivot: Column) -> DataFrame:
    """Pair each pivot with the members of its bucket that are in other clusters and could match."""
    pivots = members.filter(is_pivot).select(
        "bucket", struct("node", "root", "need", "reach").alias("other")
    )
    return (
        members.join(pivots, "bucket")
        .filter("root != other.root AND least(reach, other.reach) >= need + other.need")
        .select("node", col("other.node").alias("pivot"))
    )


def _verify_candidate_pairs(
    work: Workspace, pairs: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(node, root)`` edges whose exact weighted Jaccard similarity meets ``threshold``."""
    ordered_pairs = pairs.select(
        greatest("node", "pivot"), least("node", "pivot")
    ).toDF("node", "root")
    vector_pairs = _with_vectors(ordered_pairs.distinct(), sketches)
    return work.store(
        map_batches(
            vector_pairs, similar_pairs, "node binary, root binary", threshold=threshold
        )
    )


def _with_vectors(pairs: DataFrame, sketches: DataFrame, *more: str) -> DataFrame:
    total_weight = (col("shared") + col("private")).alias("total")
    vectors = sketches.select(
        "node", struct("shingles", "weights", total_weight, *more)
    )
    for endpoint in ("root", "node"):
        pairs = pairs.join(vectors.toDF(endpoint, f"{endpoint}_vector"), endpoint)
    return pairs
