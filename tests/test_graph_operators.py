"""Test the graph operators against pure-Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from hearthwatt.functions.clock import MINUTE, SECOND
from hearthwatt.operators.coincidence import find_coincidence_links
from hearthwatt.operators.components import connected_components
from hearthwatt.operators.parents import count_descendants, trace_routes
from tests.compare import assert_rows, collect_rows
from tests.small_tables import at, create_df

ROOT, UNKNOWN = 0, -1


@pytest.fixture(scope="module")
def parents() -> dict[int, int | None]:
    """Build a parent map with random trees attached to a long chain, various cycles and orphans."""
    rng = random.Random(1)
    node_ids = iter(rng.sample(range(1, 1000), 400))
    parent_by_node = dict(pairwise([*(next(node_ids) for _ in range(40)), ROOT, None]))
    parent_by_node |= {next(node_ids): None, next(node_ids): UNKNOWN}
    for length in (1, 2, 3, 8, 21):
        cycle = [next(node_ids) for _ in range(length)]
        parent_by_node |= dict(pairwise([*cycle, cycle[0]]))
    for node in node_ids:
        parent_by_node[node] = rng.choice(list(parent_by_node))
    return parent_by_node


def get_ancestor_path(parents: dict, node: int) -> list[int]:
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def test_trace_routes_matches_reference(spark, parents):
    strength = {node: node % 50 or None for node in parents}
    expected = []
    for node in parents:
        *hops, end = get_ancestor_path(parents, node)
        if end == ROOT:
            min_strength = min(filter(None, map(strength.get, hops)), default=None)
            expected.append((node, "routed", ROOT, len(hops), min_strength))
        else:
            expected.append(
                (node, "loop" if parents[end] in parents else "broken", *[None] * 3)
            )
    rows = [
        (node, parent, node == ROOT, strength[node]) for node, parent in parents.items()
    ]
    nodes_df = create_df(
        spark, "node long, parent long, is_root boolean, strength int", rows
    )
    assert_rows(trace_routes(nodes_df), expected)


def test_count_descendants_matches_reference(spark, parents):
    distances = defaultdict(list)
    for node in parents:
        for distance, ancestor in enumerate(get_ancestor_path(parents, node)):
            distances[ancestor].append(distance)
    expected = [(node, d.count(1), len(d) - 1, max(d)) for node, d in distances.items()]
    nodes_df = create_df(spark, "node long, parent long", parents.items())
    assert_rows(count_descendants(nodes_df), expected)


def find_connected_components(edges) -> dict[int, int]:
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }


def test_connected_components_are_computed_per_key(spark):
    rng = random.Random(2)
    graphs = {
        "chain": list(pairwise(rng.sample(range(200), 200))),
        "star": [(99, n) for n in range(99)],
        "sparse": [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]
        + [(7, 7)],
    }
    edges_df = create_df(
        spark, "k string, a long, b long", [(k, *e) for k in graphs for e in graphs[k]]
    )
    expected = [
        (k, *pair)
        for k in graphs
        for pair in find_connected_components(graphs[k]).items()
    ]
    assert_rows(connected_components(edges_df, ["k"]), expected)


EVENTS_SCHEMA = "k int, member long, timestamp timestamp_ntz"


@pytest.mark.parametrize("crowd", [0, 3, 10_000])
def test_dense_and_sparse_coincidence_strategies_yield_same_components(spark, crowd):
    rng = random.Random(3)
    events = [
        (
            key,
            rng.randrange(12),
            at("00:00") + rng.randrange(40 + 8 * key) * 10 * SECOND,
        )
        for key in range(40)
        for _ in range(24)
    ]
    events += [(0, 1, at("05:00") + n * SECOND) for n in range(9)] + [
        (0, 99, at("05:01:07"))
    ]
    actual = collect_rows(
        find_coincidence_links(
            create_df(spark, EVENTS_SCHEMA, events), ["k"], MINUTE, crowd
        )
    )

    for key in range(40):
        key_events = sorted(event[1:] for event in events if event[0] == key)
        pair_counts = Counter(
            (a, b)
            for (a, s), (b, t) in combinations(key_events, 2)
            if abs(s - t) <= MINUTE
        )
        expected_edges = {
            (a, b) for (a, b), count in pair_counts.items() if a != b and count >= 2
        }
        edges = {(min(a, b), max(a, b)) for k, a, b in actual if k == key and a != b}
        assert edges <= expected_edges
        assert find_connected_components(edges) == find_connected_components(
            expected_edges
        )


def test_event_burst_does_not_produce_all_pairs(spark):
    num_members = 2000
    events = [
        (1, n, at(start) + n % 50 * SECOND)
        for n in range(num_members)
        for start in ("03:00", "09:30")
    ]
    edges = collect_rows(
        find_coincidence_links(
            create_df(spark, EVENTS_SCHEMA, events), ["k"], MINUTE
        ).drop("k")
    )
    assert len(edges) < 20 * num_members
    assert find_connected_components(set(edges)) == dict.fromkeys(
        range(1, num_members), 0
    )


def test_member_with_repeating_events_is_not_paired_with_itself(spark):
    start, num_members = at("00:00"), 600
    # Two members repeat in sync, because isolated events would be filtered out early.
    repeating = [
        (1, member, start + n * 70 * SECOND)
        for n in range(10_000)
        for member in (0, num_members)
    ]
    # The first burst falls between two repeating events; the second coincides with exactly one.
    bursts = [(1, n, start + 35 * SECOND) for n in range(1, num_members)]
    bursts += [(1, -n, start + 700 * SECOND) for n in range(1, num_members)]
    edges = collect_rows(
        find_coincidence_links(
            create_df(spark, EVENTS_SCHEMA, repeating + bursts), ["k"], MINUTE
        ).drop("k")
    )
    assert len(edges) < 2 * num_members
    assert find_connected_components(set(edges)) == dict.fromkeys(
        range(1, num_members + 1), 0
    )
