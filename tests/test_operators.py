"""Test the generic operators against brute-force results on skewed input."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, combinations, pairwise, product
from math import ceil, sqrt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    repeat,
    sequence,
    spark_partition_id,
)

from counterflow.operators import intervals, spatial
from counterflow.operators.components import with_component
from counterflow.operators.joins import lookup_join, salted_join, tiled_join
from counterflow.operators.ordering import with_preceding_aggregates, with_row_number
from counterflow.operators.quantiles import exact_percentiles, with_medians
from counterflow.operators.similarity import (
    generate_candidate_pairs,
    find_fuzzy_matches,
)
from counterflow.session import temporary_settings
from tests.support import at, get_query_plan, rows, create_df


@pytest.fixture
def dice():
    return random.Random(5)


@pytest.fixture
def skewed(dice):
    positions = dice.sample(range(9999), 500)
    return [
        (dice.choice((0, 0, dice.randrange(8))), position, dice.randrange(-20, 60))
        for position in positions
    ]


def group_records(records):
    groups = defaultdict(list)
    for key, *rest in sorted(records):
        groups[key].append(tuple(rest))
    return groups


def test_row_numbers_are_consecutive_across_partitions(spark, spread_out, skewed):
    df = create_df(spark, skewed, "key int, place int, value int")
    expected = [
        (key, *row, n)
        for key, group in group_records(skewed).items()
        for n, row in enumerate(group, start=1)
    ]
    for rows_per_window in (0, 100, 1000):
        assert (
            rows(with_row_number(df, "n", ["place"], ["key"], rows_per_window))
            == expected
        )
    global_row_numbers = rows(with_row_number(df, "n", [desc("place")]), "n", "place")
    assert global_row_numbers == list(
        enumerate(
            sorted((position for _, position, _ in skewed), reverse=True), start=1
        )
    )


def test_running_aggregates_continue_across_partitions(spark, spread_out, skewed):
    value_col = col("value")
    df = create_df(spark, skewed, "key int, place int, value int")
    result_df = with_preceding_aggregates(
        df,
        ["place"],
        ["key"],
        sums={"s": value_col},
        maxima={"m": value_col},
        group_sums={"g": value_col},
    )
    expected = []
    for key, group in group_records(skewed).items():
        values = [value for _, value in group]
        running_aggregates = zip(
            group, [0, *accumulate(values)], [None, *accumulate(values, max)]
        )
        expected += [
            (key, *row, preceding_sum, preceding_max, sum(values))
            for row, preceding_sum, preceding_max in running_aggregates
        ]
    assert rows(result_df) == expected


@pytest.mark.parametrize("values_per_task", [5, 1000])
def test_medians_are_exact_for_split_and_unsplit_groups(
    spark, spread_out, skewed, values_per_task
):
    histogram_df = (
        create_df(spark, skewed, "key int, place int, value int")
        .groupBy("key", "value")
        .count()
    )
    median_exprs = {
        "median": col("value"),
        "deviation": F.abs(col("value") - col("median")),
    }
    result_df = (
        with_medians(histogram_df, ["key"], median_exprs, values_per_task)
        .select("key", "n_values", *median_exprs)
        .distinct()
    )
    expected = []
    for key, group in group_records(skewed).items():
        median = statistics.median(value for _, value in group)
        expected.append(
            (
                key,
                len(group),
                median,
                statistics.median(abs(value - median) for _, value in group),
            )
        )
    assert rows(result_df) == expected


def test_percentiles_use_nearest_rank_method(spark, spread_out, skewed):
    histogram_df = (
        create_df(spark, skewed, "key int, place int, value int")
        .groupBy("key", "value")
        .count()
    )
    sorted_values_by_key = {
        key: sorted(value for _, value in group)
        for key, group in group_records(skewed).items()
    }
    expected = [
        (key, *(values[ceil(len(values) * p / 100) - 1] for p in (1, 50, 95)))
        for key, values in sorted_values_by_key.items()
    ]
    assert (
        rows(
            exact_percentiles(
                histogram_df, ["key"], "value", {"a": 1, "b": 50, "c": 95}
            )
        )
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, how):
    facts_df = create_df(
        spark, [*skewed, (None, 0, 0)], "key bigint, place int, value int"
    )
    lookup_df = create_df(
        spark,
        [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (99, "e")],
        "key int, label string",
    )
    assert rows(
        salted_join(facts_df, lookup_df, ["key"], how, rows_per_salt=50)
    ) == rows(facts_df.join(lookup_df, "key", how))


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, spread_out):
    facts_df = spark.range(0, 3200, numPartitions=32).select(
        (col("id") * 0).alias("key")
    )
    joined_df = salted_join(
        facts_df, spark.range(3).toDF("key"), ["key"], rows_per_salt=100
    )
    assert (
        max(
            n_rows
            for _, n_rows in rows(joined_df.groupBy(spark_partition_id()).count())
        )
        <= 1600
    )


def test_lookup_join_broadcasts_only_within_size_threshold(spark):
    facts_df = spark.range(100_000)
    large_lookup_df = spark.range(100_000)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4KB"}):
        assert "SortMergeJoin" in get_query_plan(
            lookup_join(facts_df, large_lookup_df, ["id"])
        )
        assert "SortMergeJoin" not in get_query_plan(
            lookup_join(facts_df, large_lookup_df.filter("id < 10"), ["id"])
        )
        wide_df = large_lookup_df.filter("id < 10").withColumn(
            "text", repeat(col("id").cast("string"), 1000)
        )
        assert "SortMergeJoin" in get_query_plan(lookup_join(facts_df, wide_df, ["id"]))
        exploded_df = spark.range(1).select(
            explode(sequence("id", lit(9999))).alias("id")
        )
        assert "SortMergeJoin" in get_query_plan(
            lookup_join(facts_df, exploded_df, ["id"])
        )


def test_tiled_join_distributes_key_skewed_on_both_sides(spark):
    join_key = greatest("id", lit(90)).alias("key")
    left_df, right_df = (
        spark.range(n).select(join_key, col("id").alias(f"of_{n}")) for n in (100, 120)
    )
    joined_df = tiled_join(left_df, right_df, ["key"], rows_per_side=10)
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
    assert (
        max(
            n_rows
            for _, n_rows in rows(joined_df.groupBy(spark_partition_id()).count())
        )
        < 91 * 91 / 2
    )


def test_short_names_generate_few_candidate_pairs(spark, dice):
    names = [
        ("".join(dice.choices("abcdefghijklmnopqrstuvwxyz", k=4)),) for _ in range(2000)
    ]
    query_df, reference_df = (
        create_df(spark, subset, "name string")
        for subset in (names[:1000], names[1000:])
    )
    assert generate_candidate_pairs(query_df, reference_df).count() < 30_000


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark, dice):
    nodes = dice.sample(range(-500, 500), 400)
    chain_nodes = nodes[:250]
    star_nodes = nodes[250:390]
    isolated_nodes = nodes[390:]
    edges = [
        *pairwise(chain_nodes),
        *((star_nodes[0], node) for node in star_nodes),
        (isolated_nodes[0], isolated_nodes[0]),
    ]
    components_df = with_component(
        create_df(spark, [(node,) for node in nodes], "id bigint"),
        "id",
        create_df(spark, edges, "a bigint, b bigint"),
    )
    actual = {
        frozenset(node for (node,) in group)
        for group in group_records(rows(components_df, "component", "id")).values()
    }
    assert actual == {
        frozenset(chain_nodes),
        frozenset(star_nodes),
        *(frozenset([node]) for node in isolated_nodes),
    }


def test_nearest_targets_are_exact_near_dense_cluster(spark, dice):
    coordinates = [
        (dice.randrange(-40, 40) / 2, dice.randrange(40) / 2) for _ in range(150)
    ] + [(3.0, 3.0)] * 40
    coordinates += [
        (float(dice.randrange(-300, 300)), float(dice.randrange(-300, 300)))
        for _ in range(60)
    ]
    targets = [
        (target_id, *point)
        for target_id, point in enumerate(dice.sample(coordinates, 200))
    ]
    cell_size = spatial.cell_size_for(100)
    points_df = create_df(spark, list(set(coordinates)), "x double, y double")
    search_cells_df = spatial.explode_to_cells(
        points_df, cell_size, spatial.neighbour_offsets(1)
    )
    nearest_df = spatial.find_nearest_targets(
        search_cells_df,
        create_df(spark, targets, "target_id int, x double, y double"),
        3,
        100,
        cell_size,
        targets_per_cell=10,
    )
    expected = []
    for x, y in set(coordinates):
        ranked = sorted(
            (sqrt((x - tx) ** 2 + (y - ty) ** 2), target_id)
            for target_id, tx, ty in targets
        )
        expected += [
            (x, y, target_id, distance)
            for distance, target_id in ranked[:3]
            if distance <= 100
        ]
    assert rows(nearest_df) == sorted(expected)


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        previous_costs, costs = costs, [i]
        for j, target_char in enumerate(target, start=1):
            costs.append(
                min(
                    previous_costs[j] + 1,
                    costs[-1] + 1,
                    previous_costs[j - 1] + (source_char != target_char),
                )
            )
    return costs[-1]


def test_fuzzy_matching_finds_all_pairs_within_max_edit_distance(spark, dice):
    alphabet = "abö🚲"

    def add_typos(word):
        for _ in range(dice.randrange(4)):
            position = dice.randint(0, len(word))
            word = (
                word[:position]
                + dice.choice(("", *alphabet))
                + word[position + dice.randint(0, 1) :]
            )
        return word

    lengths = [0, 1, 2, 3, 5, 15, 16, 17, 33, 50] * 3 + [140]
    reference_words = {"".join(dice.choices(alphabet, k=length)) for length in lengths}
    query_words = {
        add_typos(word) for word in sorted(reference_words) for _ in range(12)
    }
    expected = [
        (a, b, distance)
        for a, b in product(query_words, reference_words)
        if (distance := edit_distance(a, b)) <= 2
    ]
    input_dfs = (
        create_df(spark, [(word,) for word in words], "word string")
        for words in (query_words, reference_words)
    )
    assert rows(find_fuzzy_matches(*input_dfs)) == sorted(expected)


@pytest.fixture
def instants(dice):
    origin = at("1969-12-30")
    return [
        origin + timedelta(seconds=dice.choice((1, 4096, 86400)) * dice.randrange(60))
        for _ in range(40)
    ]


@pytest.fixture
def periods(dice, instants):
    end_times = [*instants, None]
    return [
        (
            n,
            dice.choice("aab"),
            dice.randrange(4),
            dice.choice(instants),
            dice.choice(end_times),
        )
        for n in range(60)
    ]


PERIOD_SCHEMA = "row_id int, key string, owner int, valid_from timestamp_ntz, valid_to timestamp_ntz"
MAX_TIMESTAMP = at("9999-12-31")


def test_finds_overlapping_periods_without_duplicates(spark, periods):
    overlaps_df = intervals.find_overlapping_periods(
        create_df(spark, periods, PERIOD_SCHEMA), "key", "owner", "row_id"
    )
    expected = [
        [a[0], b[0]]
        for a, b in combinations(periods, 2)
        if a[1] == b[1]
        and a[2] != b[2]
        and max(a[3], b[3]) < min(a[4] or MAX_TIMESTAMP, b[4] or MAX_TIMESTAMP)
    ]
    assert (
        sorted(map(sorted, rows(overlaps_df, "earlier.row_id", "later.row_id")))
        == expected
    )


def test_events_match_max_entry_valid_at_event_time(spark, periods, instants):
    periods = periods[:25]
    events = [
        (key, ts + timedelta(seconds=offset))
        for key, ts, offset in product("abc", instants, (-1, 0, 1))
    ]
    timeline_df = intervals.build_entry_timeline(
        create_df(spark, periods, PERIOD_SCHEMA), "key", col("row_id")
    )
    events_df = create_df(spark, events, "key string, ts timestamp_ntz")
    partial_counts_df = intervals.aggregate_by_entry(
        events_df, timeline_df, "key", count("*").alias("n")
    )
    actual = {
        tuple(group): n
        for *group, n in rows(
            partial_counts_df.groupBy("key", "reading_date", "entry").sum("n")
        )
    }

    def get_active_entry(key, ts):
        active_ids = [
            row_id
            for row_id, period_key, _, start, end in periods
            if period_key == key and start <= ts < (end or MAX_TIMESTAMP)
        ]
        return max(active_ids, default=None)

    assert actual == Counter(
        (key, ts.date(), get_active_entry(key, ts)) for key, ts in events
    )
