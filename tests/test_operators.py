"""Tests for the generic operators against brute-force implementations, using random data with one hot key."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from forgelake.operators import graphs, joins, pairs, ranking, timelines
from forgelake.operators.ancestry import trace_roots
from forgelake.operators.rows import constant_rows, latest_per_key, repeat_rows
from tests.support import assert_same_rows, configured, collect_rows, utc

START = utc("2024-01-01")


@pytest.fixture
def draw() -> random.Random:
    return random.Random(7)


def sample_skewed_key(draw: random.Random, num_other_keys: int = 8) -> str:
    return "hot" if draw.random() < 0.4 else f"k{draw.randrange(num_other_keys)}"


def group_by_key(entries) -> dict:
    groups = defaultdict(list)
    for key, value in entries:
        groups[key].append(value)
    return groups


def test_latest_per_key_ranks_nulls_lowest_and_deduplicates_ties(spark):
    rows = [
        ("a", 1, 9),
        ("a", 2, None),
        ("a", 2, 0),
        ("b", None, None),
        ("b", None, None),
        (None, 1, 1),
    ]
    latest_df = latest_per_key(
        constant_rows(spark, rows, "key string, load int, day int"),
        ["key"],
        ["load", "day"],
    )
    assert_same_rows(latest_df, [("a", 2, 0), ("b", None, None), (None, 1, 1)])


def test_repeat_rows_spans_block_boundaries(spark):
    df = constant_rows(spark, [(1,), (4,), (5,), (9,)], "times long")
    expected = [(times, copy) for times in (1, 4, 5, 9) for copy in range(1, times + 1)]
    assert_same_rows(repeat_rows(df, df["times"], "copy", block=4), expected)


@pytest.mark.parametrize(("descending", "rank_nulls"), [(True, True), (False, False)])
def test_rank_counts_preceding_rows(spark, draw, descending, rank_nulls):
    values = [
        draw.choice([0, None, draw.randint(-50, 50), draw.randint(1000, 1100)])
        for _ in range(200)
    ]
    values += [2**63 - 1, 2**63 - 2, -(2**63)]
    non_null_values = [value for value in values if value is not None]

    def compute_rank(value):
        if value is None:
            return len(non_null_values) + 1 if rank_nulls else None
        return 1 + sum(
            other > value if descending else other < value for other in non_null_values
        )

    df = constant_rows(spark, [(value,) for value in values], "value long")
    ranked_df = ranking.with_rank(df, "value", "rank", descending, rank_nulls)
    assert_same_rows(ranked_df, [(value, compute_rank(value)) for value in values])


def test_positions_are_consecutive_per_key_despite_ties(spark, draw):
    rows = [
        (sample_skewed_key(draw), draw.randrange(4), row_id) for row_id in range(600)
    ]
    numbered_df = ranking.with_position(
        constant_rows(spark, rows, "key string, value int, id int"),
        "key",
        "value",
        "id",
    )
    values_by_key = group_by_key((key, value) for key, value, _ in rows)
    expected = [
        (key, position, value)
        for key, values in values_by_key.items()
        for position, value in enumerate(sorted(values, reverse=True), 1)
    ]
    assert_same_rows(numbered_df.select("key", "position", "value"), expected)


def test_percentiles_use_nearest_rank_method(spark, draw):
    rows = [
        (sample_skewed_key(draw), draw.choice([None, *range(-3, 30)]))
        for _ in range(500)
    ] + [("single", 4)]
    histogram_df = ranking.cumulative_histogram(
        constant_rows(spark, rows, "key string, value int"), ["key"], "value"
    )
    actual_df = histogram_df.groupBy("key").agg(
        *(ranking.percentile("value", percent) for percent in (50, 90, 99))
    )
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(percent * len(values) / 100) - 1]
                for percent in (50, 90, 99)
            ),
        )
        for key, values in group_by_key(
            row for row in rows if row[1] is not None
        ).items()
    ]
    assert_same_rows(actual_df, expected)


def test_diff_by_key_is_null_safe_and_skips_ignored_columns(spark):
    schema = "key string, value int, stamp int"
    before_df = constant_rows(
        spark, [("same", None, 1), ("changed", None, 1), ("gone", None, 1)], schema
    )
    after_df = constant_rows(
        spark, [("same", None, 2), ("changed", 0, 1), ("new", None, 2)], schema
    )
    actions = dict(
        collect_rows(
            joins.diff_by_key(before_df, after_df, "key", ignore=["stamp"]),
            "key",
            "action",
        )
    )
    assert actions == {
        "same": "unchanged",
        "changed": "updated",
        "gone": "deleted",
        "new": "inserted",
    }


def test_as_of_join_matches_latest_state_at_or_before_each_event(spark, draw):
    def sample_time():
        return START + timedelta(days=10 * draw.randint(-20, 20))

    states = [
        (key, ts, draw.choice([None, 1, 2]))
        for key, ts in {(sample_skewed_key(draw), sample_time()) for _ in range(40)}
    ]
    events = [
        (i, sample_skewed_key(draw, 10), sample_time() if i % 20 else None)
        for i in range(300)
    ]

    def get_state_as_of(key, ts):
        prior_states = [
            state[1:] for state in states if state[0] == key and ts and state[1] <= ts
        ]
        return max(prior_states, default=(None, None))

    joined_df = joins.as_of_join(
        constant_rows(spark, events, "id int, key string, at timestamp"),
        constant_rows(spark, states, "key string, since timestamp, value int"),
        "key",
        "at",
        "since",
    )
    assert_same_rows(
        joined_df,
        [
            (event_id, key, ts, *get_state_as_of(key, ts))
            for event_id, key, ts in events
        ],
    )


def test_sessionize_splits_only_when_gap_is_exceeded(spark, draw):
    gap = timedelta(hours=2)
    events = [
        (
            sample_skewed_key(draw),
            START + draw.randrange(300) * gap / 4,
            draw.choice("xyz"),
        )
        for _ in range(300)
    ]
    events += [
        ("early", utc("1969-12-31T22:30:00") + step * gap, "x") for step in range(3)
    ]
    expected = []
    for key, key_events in group_by_key(
        (key, (ts, place)) for key, ts, place in events
    ).items():
        sessions = []
        for event in sorted(key_events):
            if not sessions or event[0] - sessions[-1][-1][0] > gap:
                sessions.append([])
            sessions[-1].append(event)
        expected += [
            (key, rows[0][0], rows[-1][0], len(rows), len({place for _, place in rows}))
            for rows in sessions
        ]
    df = constant_rows(spark, events, "key string, at timestamp, place string")
    assert_same_rows(timelines.sessionize(df, "key", "at", "place", gap), expected)


@pytest.fixture
def holdings(draw) -> dict[str, set[int]]:
    """Return item sets by key: all `h` keys have item 0, half have item 1, and `fork` keys share a large item range."""
    item_sets = {
        f"h{i:02d}": {0, i % 2, *draw.sample(range(2, 40), draw.randrange(5))}
        for i in range(30)
    }
    return item_sets | {f"fork{i}": set(range(100, 150 + i)) for i in range(4)}


def test_count_shared_items_covers_all_pairs_across_tiles(spark, draw, holdings):
    flags = {
        (key, item): draw.random() < 0.3
        for key, items in holdings.items()
        for item in items
    }
    rows = [(*pair, flag) for pair, flag in flags.items()]
    df = constant_rows(spark, rows, "holder string, item int, flag boolean")
    expected = [
        (
            a,
            b,
            len(common),
            sum(flags[a, item] for item in common),
            sum(flags[b, item] for item in common),
        )
        for a, b in combinations(sorted(holdings), 2)
        if (common := holdings[a] & holdings[b])
    ]
    assert_same_rows(
        pairs.count_shared_items(df, "holder", "item", "flag", tile=4), expected
    )


def test_candidate_pruning_preserves_all_overlaps(spark, holdings):
    rows = [(key, item) for key, items in holdings.items() for item in items]
    expected = [
        (a, b, shared_count, len(holdings[a]), len(holdings[b]))
        for a, b in combinations(sorted(holdings), 2)
        if (shared_count := len(holdings[a] & holdings[b])) >= 2
    ]
    df = constant_rows(spark, rows, "holder string, item int")
    assert_same_rows(
        pairs.find_multi_item_overlaps(df, "holder", "item", tile=4), expected
    )


def test_candidate_pairs_stay_bounded_with_hot_item_and_hot_key(spark):
    rows = [
        (f"small{i}", item)
        for i in range(600)
        for item in ("everywhere", f"wide{i % 30}")
    ]
    rows += [
        (f"pad{i}", item)
        for i in range(21_000)
        for item in (f"wide{i % 30}", f"own{i}")
    ]
    rows += [
        ("huge", item) for item in ("everywhere", *(f"own{i}" for i in range(21_000)))
    ]
    df = constant_rows(spark, rows, "holder string, item string")
    overlap_count = pairs.find_multi_item_overlaps(df, "holder", "item").count()
    assert overlap_count == 30 * math.comb(20, 2)
    assert pairs._generate_candidate_pairs(df, pairs.TILE_SIZE).count() <= 2 * (
        len(rows) + overlap_count
    )


@pytest.mark.parametrize("broadcast_rows", ["100", "100000"])
def test_connected_components_handles_long_chains_and_large_star_graphs(
    spark, draw, broadcast_rows
):
    chain = [f"c{i}" for i in draw.sample(range(1000), 120)]
    star = [f"s{i}" for i in range(600)]
    rows = [
        (node, f"link{index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [(node, "hub") for node in star] + [
        ("p", "twice"),
        ("p", "twice"),
        ("q", "twice"),
        ("alone", "own"),
    ]
    with configured(spark, {joins.BROADCAST_ROWS: broadcast_rows}):
        labels_df = graphs.connected_components(
            constant_rows(spark, rows, "name string, link string"), "name", "link"
        )
    components = group_by_key(collect_rows(labels_df, "component", "name"))
    assert sorted(map(sorted, components.values())) == [
        sorted(chain),
        ["p", "q"],
        sorted(star),
    ]
    assert all(label in members for label, members in components.items())


@pytest.mark.parametrize("batch_rows", ["1", "7", "10000"])
def test_trace_roots_resolves_deep_trees_and_returns_null_for_cycles(
    spark, draw, batch_rows
):
    parents = {"n0": None, **{f"n{i}": f"n{i - 1}" for i in range(1, 150)}}
    parents |= {
        f"leaf{i}": f"n{draw.choice([5, draw.randrange(150)])}" for i in range(50)
    }
    parents |= {
        "cut": "missing",
        "after": "cut",
        "self": "self",
        "x": "y",
        "y": "z",
        "z": "x",
        "into": "x",
    }

    def find_root(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, depth, parents[node] is None
            node = parents[node]
        return None, None, None

    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        roots_df = trace_roots(
            constant_rows(spark, parents.items(), "name string, parent string"),
            "name",
            "parent",
        )
    assert_same_rows(
        roots_df, [(node, parent, *find_root(node)) for node, parent in parents.items()]
    )


def test_pagerank_matches_power_iteration(spark, draw):
    weights = Counter(
        (sample_skewed_key(draw), f"r{draw.randrange(12)}") for _ in range(80)
    )
    edges = [
        edge
        for (a, b), weight in weights.items()
        for edge in ((a, b, weight), (b, a, weight))
    ]
    out_weights = {
        node: sum(values)
        for node, values in group_by_key((a, weight) for a, _, weight in edges).items()
    }
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(6):
        contributions = group_by_key(
            (b, scores[a] * weight / out_weights[a]) for a, b, weight in edges
        )
        scores = {
            node: 0.15 / len(scores) + 0.85 * sum(values)
            for node, values in contributions.items()
        }
    edges_df = constant_rows(spark, edges[::2], "a string, b string, weight int")
    assert_same_rows(graphs.pagerank(edges_df, 6), list(scores.items()))
