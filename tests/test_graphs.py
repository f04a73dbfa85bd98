"""Tests for reporting chains and customer clusters against brute force, using synthetic data."""

import random
from collections import Counter

from tallyhouse.operators.clusters import (
    connected_components,
    duplicate_customer_clusters,
)
from tallyhouse.operators.hierarchy import staff_reporting_chains
from tests.comparison import to_multiset


def brute_force_reporting_chains(managers, order_counts):
    chain_info = {}
    team_sizes = Counter()
    team_orders = Counter()
    for staff_id in managers:
        chain, node = [], staff_id
        while node in managers and node not in chain:
            chain.append(node)
            node = managers[node]
        status = "cyclic" if node in chain else "rooted" if node is None else "broken"
        chain_info[staff_id] = (
            status,
            *((None, None) if node in chain else (chain[-1], len(chain) - 1)),
        )
        team_sizes.update(chain)
        team_orders.update(dict.fromkeys(chain, order_counts[staff_id]))
    return [
        (staff_id, *chain_info[staff_id], team_sizes[staff_id], team_orders[staff_id])
        for staff_id in managers
    ]


def test_long_chains_cycles_and_missing_managers(frame):
    rng = random.Random(5)
    ids = rng.sample(range(10_000), 700)
    managers = dict(zip(ids[:600], ids[1:]))
    # A rooted chain of 300, a chain of 130 leading into a cycle of 70, a cycle of 64,
    # a chain ending in a missing manager, and a self-loop.
    overrides = {299: None, 499: ids[430], 563: ids[500], 598: -1, 599: ids[599]}
    managers |= {ids[index]: manager_id for index, manager_id in overrides.items()}
    managers |= {staff_id: rng.choice(ids) for staff_id in ids[600:]}
    sellers = rng.choices([*ids, None, -1], k=2_000)

    staffs = frame(
        "staff_id bigint, manager_id bigint",
        [*managers.items(), (ids[0], None), (None, 1)],
    )
    actual_df = staff_reporting_chains(
        staffs, frame("staff_id bigint", [(seller,) for seller in sellers])
    )
    assert to_multiset(actual_df) == to_multiset(
        brute_force_reporting_chains(managers, Counter(sellers))
    )


def test_isolated_long_cycle_forms_one_team(frame):
    staffs = frame(
        "staff_id bigint, manager_id bigint", [(n, (n + 1) % 21) for n in range(21)]
    )
    actual_df = staff_reporting_chains(staffs, frame("staff_id bigint", [(3,)]))
    assert to_multiset(actual_df) == to_multiset(
        (n, "cyclic", None, None, 21, 1) for n in range(21)
    )


def test_connected_components_of_long_paths(frame):
    nodes = random.Random(3).sample(range(10**12), 6_000)
    paths = [nodes[:5_000], nodes[5_000:5_998], nodes[5_998:]]
    edges = [edge for path in paths for edge in zip(path, path[1:])]
    components = {}
    for row in connected_components(
        frame("a bigint, b bigint", edges + [(7, 7)])
    ).collect():
        components.setdefault(row.component, []).append(row.node)
    assert sorted(map(sorted, components.values())) == sorted(map(sorted, paths))


def test_customers_match_only_on_plausible_email_or_phone(frame):
    rows = [
        (1, " A@Example.com\n", None),
        (2, "a@example.com", "555-0100"),
        (3, None, "(555) 0100"),
        (4, "none", "0100"),
        (5, "none", "0100"),
        (None, "a@example.com", "555-0199"),
        (6, None, "555-0199"),
    ]
    actual_df = duplicate_customer_clusters(
        frame("customer_id bigint, email string, phone string", rows)
    )
    assert to_multiset(actual_df) == to_multiset(
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]
    )
