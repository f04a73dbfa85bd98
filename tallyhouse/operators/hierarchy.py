"""Resolve reporting hierarchies of any depth, including cycles and dangling manager references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    try_add,
    try_sum,
    when,
)

from tallyhouse.operators.keyed import key_counts, lookup
from tallyhouse.session import attach_observation
from tallyhouse.sources.workspace import keep, workspace

_TEAM_COLUMNS = ["team_size", "team_order_rows"]


def staff_reporting_chains(staffs: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each staff member's top manager, depth, and the size and order count of their subtree.

    ``status`` is ``rooted`` if the chain ends at someone without a manager, ``broken`` if it ends
    at an unknown manager, and ``cyclic`` if it never ends. Pointer jumping doubles the distance
    traversed on each iteration, so the iteration count is logarithmic in the longest chain.
    """
    with workspace(staffs.sparkSession) as ws:
        chains, previous_reached = ws.store(_init_chains(staffs, orders)), None
        while True:
            next_chains, observation = attach_observation(
                _jump_pointers(chains),
                reached=count_if("reached"),
                relabelled=count_if(col("relabelled") & col("ahead").isNotNull()),
            )
            chains = ws.store(next_chains)
            metrics = observation.get
            # Only nodes in a cycle are still reached as the jumps grow, so the count converges.
            converged = (
                metrics["reached"] == previous_reached and not metrics["relabelled"]
            )
            if converged or not metrics["reached"]:
                return keep(_summarise_chains(chains))
            previous_reached = metrics["reached"]


def _init_chains(staffs: DataFrame, orders: DataFrame) -> DataFrame:
    """Build each staff member's initial traversal state from their direct manager.

    ``ahead`` is the next unvisited ancestor, or null once the chain has ended. ``top`` is the last
    visited node, ``depth`` steps away, and ``least`` is the minimum id on the path.
    """
    valid_staff = staffs.dropna(subset="staff_id")
    edges = valid_staff.groupBy("staff_id").agg(F.min("manager_id").alias("boss"))
    manager_lookup = edges.select(
        col("staff_id").alias("boss"), col("staff_id").alias("ahead")
    )
    staff_orders = edges.join(
        key_counts(orders, "staff_id", "orders"), "staff_id", "left"
    )
    own_orders = coalesce("orders", lit(0))
    return lookup(staff_orders, manager_lookup, "boss").select(
        "staff_id",
        "ahead",
        col("staff_id").alias("top"),
        col("boss").isNull().alias("rooted"),
        lit(0).cast("bigint").alias("depth"),
        col("staff_id").alias("least"),
        own_orders.alias("own_orders"),
        lit(1).cast("bigint").alias("team_size"),
        own_orders.alias("team_order_rows"),
    )


def _jump_pointers(chains: DataFrame) -> DataFrame:
    """Merge in the state of each node's ``ahead`` ancestor, and roll team totals up to it."""
    state = struct("ahead", "top", "rooted", "depth", "least")
    ancestor_states = chains.select(col("staff_id").alias("ahead"), state.alias("next"))
    # Sums in a cycle count nodes repeatedly and may overflow; _summarise_chains replaces them.
    descendant_totals = (
        chains.dropna(subset="ahead")
        .groupBy(col("ahead").alias("staff_id"))
        .agg(
            struct(*[try_sum(name).alias(name) for name in _TEAM_COLUMNS]).alias(
                "below"
            )
        )
    )
    return lookup(
        chains.join(descendant_totals, "staff_id", "left"), ancestor_states, "ahead"
    ).select(
        "staff_id",
        "next.ahead",
        coalesce("next.top", "top").alias("top"),
        coalesce("next.rooted", "rooted").alias("rooted"),
        coalesce(col("depth") + col("next.depth") + 1, "depth").alias("depth"),
        least("least", "next.least").alias("least"),
        "own_orders",
        *[
            try_add(name, coalesce(f"below.{name}", lit(0))).alias(name)
            for name in _TEAM_COLUMNS
        ],
        col("below").isNotNull().alias("reached"),
        (col("next.least") < col("least")).alias("relabelled"),
    )


def _summarise_chains(chains: DataFrame) -> DataFrame:
    """Derive status and totals. A cycle's members share one team: everyone whose chain enters it."""
    cycle_id = when(col("reached"), col("least")).alias("loop")
    cycle_members = chains.filter("reached").select(
        col("staff_id").alias("ahead"), cycle_id
    )
    cycle_totals = (
        lookup(chains, cycle_members, "ahead", "inner")
        .groupBy("loop")
        .agg(count("*").alias("loop_size"), F.sum("own_orders").alias("loop_orders"))
    )
    terminates = col("ahead").isNull()
    status = (
        when(~terminates, "cyclic").when(col("rooted"), "rooted").otherwise("broken")
    )
    return lookup(chains.select("*", cycle_id), cycle_totals, "loop").select(
        "staff_id",
        status.alias("status"),
        when(terminates, col("top")).alias("top_staff_id"),
        when(terminates, col("depth")).cast("int").alias("depth"),
        coalesce("loop_size", "team_size").alias("team_size"),
        coalesce("loop_orders", "team_order_rows").alias("team_order_rows"),
    )
