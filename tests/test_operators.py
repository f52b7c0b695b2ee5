"""Tests that compare skew-aware operators with their plain, single-task equivalents."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from candlemill.operators import blocks as ordered
from candlemill.operators import graphs, skew, timeline
from candlemill.operators.dedupe import descending, keep_first
from tests.helpers import assert_rows_equal, at, make_df, settings, collect_sorted


def make_key_window():
    return Window.partitionBy("key").orderBy("n")


@pytest.fixture(scope="module")
def skewed(spark):
    """Build rows for a hot key, a hot null key and small groups, with many null and tied values."""
    rng = random.Random(1)
    sizes = {"hot": 400, None: 90, "warm": 13, "cool": 3, "lone": 1}
    rows = [
        (key, n, rng.choice([None, 0, 0, 0, rng.randint(-50, 50)]))
        for key, size in sizes.items()
        for n in rng.sample(range(10_000), size)
    ]
    return make_df(spark, "key string, n bigint, value bigint", rows)


@pytest.fixture(scope="module")
def timed(spark, skewed):
    """Build timestamped rows and time ranges over them.

    The ranges include duplicates, reversed bounds, zero-length ranges and unmatched keys.
    """
    rng = random.Random(2)
    keyed_rows = collect_sorted(skewed.where("key IS NOT NULL"))

    def to_timestamp(seconds):
        return at("2026-01-01") + timedelta(seconds=seconds)

    def sample_bound():
        return to_timestamp(rng.choice(keyed_rows)[1] + rng.choice([0, 0, 1]))

    keys = rng.choices(["hot", "hot", "warm", "none", None], k=60)
    spans = [(key, sample_bound(), sample_bound()) for key in keys]
    spans += [("hot", to_timestamp(500), to_timestamp(900))] * 60
    spans += [(key, to_timestamp(n), to_timestamp(n)) for key, n, _ in keyed_rows[:5]]
    points = [(key, to_timestamp(n), value) for key, n, value in keyed_rows]
    df = make_df(spark, "key string, ts timestamp_ntz, value bigint", points)
    range_schema = "id int, key string, start_ts timestamp_ntz, end_ts timestamp_ntz"
    return df, make_df(
        spark, range_schema, [(i, *span) for i, span in enumerate(spans)]
    )


def test_lag_and_lead_cross_block_boundaries(skewed, either_path):
    actual = ordered.with_neighbours(
        skewed, ["key"], ["n"], back=("n", -20), ahead=("n", 3)
    )
    window = make_key_window()
    expected_columns = {
        "back": F.lag("n", 20).over(window),
        "ahead": F.lead("n", 3).over(window),
    }
    assert_rows_equal(actual, skewed.withColumns(expected_columns))


def test_running_aggregates_carry_across_block_boundaries(skewed, either_path):
    value = F.col("value")
    filled = F.coalesce("value", F.lit(0))
    blocks = ordered.Blocks.plan(skewed, ["key"], ["n"])
    actual = blocks.accumulate(
        blocks.assign(skewed),
        total=ordered.running_sum(filled),
        record=ordered.running_max(value, inclusive=False),
        floor=ordered.remaining_min(value),
    )
    forward_window = make_key_window().rowsBetween(0, Window.unboundedFollowing)
    expected_columns = {
        "total": F.sum(filled).over(make_key_window()),
        "record": F.max(value).over(
            make_key_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
        "floor": F.min(value).over(forward_window),
    }
    assert_rows_equal(blocks.release(actual), skewed.withColumns(expected_columns))


def test_blocks_stay_balanced_when_hot_group_has_skewed_sort_key(spark):
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id % 500)) AS key",
        "IF(id < 80000, id, id * id) AS n",
    )
    with settings(spark, {skew.BLOCK_ROWS_SETTING: 1000}):
        blocks = ordered.Blocks.plan(df, ["key"], ["n"], before=5, after=2)
    assigned = blocks.assign(df)
    assert (
        assigned.groupBy(blocks.block_keys).count().agg(F.max("count")).first()[0]
        < 1600
    )
    assert assigned.count() < 94_000

    def make_lag_lead_columns(window):
        return {
            "back": F.lag("n", 5).over(window),
            "ahead": F.lead("n", 2).over(window),
        }

    actual = blocks.release(assigned.withColumns(make_lag_lead_columns(blocks.window)))
    assert_rows_equal(actual, df.withColumns(make_lag_lead_columns(make_key_window())))


def test_hot_group_table_size_is_bounded(spark, monkeypatch, strained):
    monkeypatch.setattr(skew, "MAX_PIECES", 4)
    df = spark.range(900).selectExpr("IF(id < 300, -1, id % 20) AS key")
    hot_groups = skew.find_hot_groups(df, ["key"])
    assert hot_groups.table.count() == 4
    assert hot_groups.piece_rows >= 30
    assert hot_groups.table.where("key = -1").first()["_pieces"] > 1


def test_many_large_equal_sized_groups_are_not_split(spark):
    df = spark.range(100_000).selectExpr("id % 5000 AS key")
    with settings(spark, {skew.BLOCK_ROWS_SETTING: 10}):
        assert skew.find_hot_groups(df, ["key"]) is None


def test_group_totals(skewed, either_path):
    totals = {"size": F.count("*"), "mean": F.avg("value")}
    expected_columns = {
        name: total.over(Window.partitionBy("key")) for name, total in totals.items()
    }
    actual = ordered.with_group_totals(skewed, ["key"], ["n"], **totals)
    assert_rows_equal(actual, skewed.withColumns(expected_columns))


def test_long_lookback_does_not_sort_entire_group_in_one_task(
    spark, strained, monkeypatch
):
    partition_calls = []
    partition_by = Window.partitionBy
    monkeypatch.setattr(
        Window,
        "partitionBy",
        lambda *cols: partition_calls.append(cols) or partition_by(*cols),
    )
    df = spark.range(60_000).selectExpr("'hot' AS key", "id AS n")
    blocks = ordered.Blocks.plan(df, ["key"], ["n"], before=5000)
    assert ("key", ordered.BLOCK) in partition_calls
    (boundaries,) = blocks.cuts.select("_cuts").first()
    assert 3 <= len(boundaries) <= 8
    assert {boundary.start.n - boundary.context_start.n for boundary in boundaries} == {
        5000
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, either_path, how):
    lookup = make_df(
        spark, "key string, label int", [("hot", 1), ("cool", 2), (None, 3), ("x", 4)]
    )
    assert_rows_equal(
        skew.lookup_join(skewed, lookup, ["key"], how),
        skewed.join(lookup, ["key"], how),
    )


def test_keep_first_supports_mixed_sort_directions(spark):
    df = make_df(
        spark, "key int, a int, b bigint", [(1, 2, 9), (1, 1, -(2**63)), (1, 1, 5)]
    )
    assert collect_sorted(keep_first(df, ["key"], ["a", descending("b")])) == [
        (1, 1, 5)
    ]


def test_range_stats_match_range_join(spark, timed, either_path):
    df, ranges = timed
    expected = spark.sql(
        """SELECT r.*, count(ts) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
           FROM {ranges} r LEFT JOIN {rows} b ON b.key = r.key AND ts BETWEEN start_ts AND end_ts
           GROUP BY ALL""",
        ranges=ranges,
        rows=df,
    )
    assert_rows_equal(timeline.range_stats(ranges, df, ["key"]), expected)


def test_range_stats_fall_back_to_sweep_line_when_key_has_too_many_ranges(spark, timed):
    df, ranges = timed
    expected = timeline.range_stats(ranges, df, ["key"]).toArrow()
    with settings(spark, {skew.BLOCK_ROWS_SETTING: 12}):
        assert_rows_equal(timeline.range_stats(ranges, df, ["key"]), expected)


def test_rows_in_ranges_are_deduplicated_and_numbered(timed, either_path):
    df, ranges = timed
    in_range = (df.key == ranges.key) & df.ts.between(ranges.start_ts, ranges.end_ts)
    row_number = (
        F.row_number().over(Window.partitionBy("key").orderBy("ts")).cast("bigint")
    )
    expected = df.join(ranges, in_range, "left_semi").withColumn("number", row_number)
    assert_rows_equal(timeline.rows_in_ranges(df, ranges, ["key"], "number"), expected)


def test_asof_join_excludes_exact_timestamp_matches(spark, timed, either_path):
    df, ranges = timed
    probes = ranges.selectExpr("id", "key", "start_ts AS ts")
    matched = timeline.asof_join(probes, df, ["key"], F.col("ts"), "match")
    actual = matched.select("id", "match.*")
    expected = spark.sql(
        """SELECT id, max(b.ts) FILTER (WHERE b.ts < p.ts) AS ts,
                  max_by(value, b.ts) FILTER (WHERE b.ts < p.ts) AS value
           FROM {probes} p LEFT JOIN {rows} b USING (key) GROUP BY id""",
        probes=probes,
        rows=df,
    )
    assert_rows_equal(actual, expected)


def compute_reachable_depths(neighbours, start):
    depths, frontier = {start: 0}, [start]
    for node in frontier:
        for neighbour in neighbours[node] - depths.keys():
            depths[neighbour] = depths[node] + 1
            frontier.append(neighbour)
    return depths


def test_long_chains_and_hubs_form_one_connected_component(spark, either_path):
    nodes = random.Random(3).sample(range(1000), 150)
    node_labels = [
        (node, f"link{i + step}")
        for i, node in enumerate(nodes[:24])
        for step in (0, 1)
    ]
    node_labels += [(node, "hub") for node in nodes[23:100]]
    node_labels += [(node, f"pair{i // 2}") for i, node in enumerate(nodes[100:149])]
    neighbours = defaultdict(set)
    for node, label in node_labels:
        neighbours[node].add(label)
        neighbours[label].add(node)
    roots = {
        node: min(compute_reachable_depths(neighbours, node).keys() & set(nodes))
        for node in nodes
    }
    actual = graphs.group_by_shared_labels(
        make_df(spark, "node int, label string", node_labels)
    )
    assert collect_sorted(actual) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_shortest_paths_handle_cycles_and_shortcuts(spark):
    edges = [(n, n + 1) for n in range(40)] + [(40, 20), (3, 9), (5, 5), (3, 9)]
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
    paths = [
        (n, *path)
        for n in range(41)
        for path in compute_reachable_depths(neighbours, n).items()
    ]
    expected = [(source, target, depth) for source, target, depth in paths if depth]
    actual = graphs.shortest_paths(make_df(spark, "source int, target int", edges))
    assert collect_sorted(actual) == sorted(expected)
