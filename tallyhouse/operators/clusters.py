"""Cluster duplicate customers by transitively matching their contact details."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    min_by,
    regexp_replace,
    when,
    xxhash64,
)

from tallyhouse.operators.keyed import lookup
from tallyhouse.session import attach_observation
from tallyhouse.sources.workspace import Workspace, keep, workspace

ASCII_WHITE_SPACE = " \t\n\v\f\r"
MIN_PHONE_DIGITS = 7


def duplicate_customer_clusters(customers: DataFrame) -> DataFrame:
    """Return each customer id with its cluster id (the smallest member id) and cluster size."""
    customers_with_id = customers.filter(col("customer_id").isNotNull())
    components = connected_components(build_contact_edges(customers_with_id))
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    members = lookup(components, clusters, "component").withColumnRenamed(
        "node", "customer_id"
    )
    return (
        customers_with_id.select("customer_id")
        .distinct()
        .join(members, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("cluster_id", "customer_id").alias("cluster_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


def build_contact_edges(customers: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` from each id to the smallest id with the same email or phone.

    A star graph connects the same ids as pairwise edges would, but needs only one edge per id,
    even for a placeholder value shared by millions of customers.
    """
    email = lower(btrim("email", lit(ASCII_WHITE_SPACE)))
    digits = regexp_replace("phone", "[^0-9]+", "")
    match_keys = array(
        when(email.contains("@"), email),
        when(length(digits) >= MIN_PHONE_DIGITS, digits),
    )
    contacts = customers.select(
        col("customer_id").alias("a"), explode(match_keys).alias("contact")
    )
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("a").alias("b"), F.max("a").alias("greatest"))
        .filter(col("b") < col("greatest"))
    )
    return lookup(contacts, shared_contacts, "contact", "inner").select("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with a representative of its ``component``.

    Nodes with only self-loops are omitted.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration maps every node
    to the node with the smallest hash among itself and its neighbours. This shrinks any graph by a
    constant factor on average, so the iteration count is logarithmic. Fully contracted components
    drop out of later iterations.
    """
    with workspace(edges.sparkSession) as ws:
        return keep(_contract_graph(ws, edges))


def _contract_graph(ws: Workspace, edges: DataFrame) -> DataFrame:
    mappings = []
    for seed in itertools.count():
        distinct_edges = (
            edges.filter(col("a") != col("b"))
            .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            .distinct()
        )
        observed_edges, observation = attach_observation(
            distinct_edges, edges=count("*")
        )
        edges = ws.store(observed_edges)
        if not observation.get["edges"]:
            break
        mapping = ws.store(_find_min_priority_neighbours(edges, seed))
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            mapped_edges = lookup(
                edges, mapping.withColumnRenamed("node", endpoint), endpoint
            )
            edges = mapped_edges.withColumn(endpoint, col("component")).drop(
                "component"
            )

    if not mappings:
        return edges.toDF("node", "component")
    labels = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup(mapping, labels.toDF("component", "final"), "component")
        labels = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _find_min_priority_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    preferred = when(hash_node("a") <= hash_node("b"), col("a")).otherwise(col("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), preferred.alias("preferred")
    )
    return endpoints.groupBy("node").agg(
        min_by("preferred", hash_node("preferred")).alias("component")
    )
