"""Test that the skew-safe operators match brute-force results and spread skewed keys across partitions."""

import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbside.operators.components import connected_components
from curbside.operators.joins import anti_join, fits_broadcast, lookup_join
from curbside.operators.ordering import (
    get_first_n_rows,
    add_global_row_number,
    sort_with_salting,
    add_exclusive_prefix_sum,
)
from curbside.operators.ranking import rank_by_value, get_top_n_with_ties
from curbside.operators.skew import find_skewed_keys, add_duplicate_index
from curbside.operators.windows import moving_average
from curbside.settings import BROADCAST_BYTES, ROWS_PER_TASK
from curbside.sources.scratch import stage
from curbside.sources.tables import inline_table
from tests import comparing
from tests.comparing import as_rows, assert_same_rows, sort_key

NAN = math.nan
HYPOTHESIS_SETTINGS = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
KEYED_VALUES = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", None]),
        st.sampled_from([None, NAN, -1.0, 0.0, 2.0, 7.5]),
    ),
    min_size=60,
    max_size=150,
)


def make_repartitioned_df(spark, rows, schema):
    return stage(inline_table(spark, rows, schema).repartition(5))


def largest_partition_share(df) -> float:
    sizes = [
        row["count"]
        for row in df.select(F.spark_partition_id().alias("p"))
        .groupBy("p")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_is_null_safe(spark, any_scale, how):
    facts = (
        [("hot", 0)] * 90
        + [(None, n) for n in range(40)]
        + [("cold", 1), ("unlisted", 2)]
        + [("gone", 3)] * 50
    )
    names = {"hot": "h", None: "n", "cold": "c", "unused": "u"}
    lookup_df = inline_table(spark, names.items(), "key string, name string")
    expected = {
        "inner": [(*fact, names[fact[0]]) for fact in facts if fact[0] in names],
        "left": [(*fact, names.get(fact[0])) for fact in facts],
        "left_semi": [fact for fact in facts if fact[0] in names],
        "left_anti": [fact for fact in facts if fact[0] not in names],
    }
    assert_same_rows(
        lookup_join(
            make_repartitioned_df(spark, facts, "key string, n int"),
            lookup_df,
            ["key"],
            how,
        ),
        expected[how],
    )


def test_lookup_join_salts_int_and_bigint_keys_consistently(spark, at_scale):
    facts_df = spark.range(0, 400, 1, 8).selectExpr("1 AS key")
    assert (
        lookup_join(
            facts_df,
            inline_table(spark, [(1, "one")], "key bigint, name string"),
            ["key"],
        ).count()
        == 400
    )


def test_lookup_join_keeps_duplicate_rows_spread_across_partitions(spark, at_scale):
    duplicates_df = spark.range(0, 3200, 1, 32).selectExpr("'hot' AS key")
    joined_df = lookup_join(
        duplicates_df, inline_table(spark, [("hot", 1)], "key string, n int"), ["key"]
    )
    assert largest_partition_share(joined_df) < 0.3


def test_lookup_join_spreads_skewed_key_from_single_partition(spark, at_scale):
    df = spark.range(0, 3200, 1, 1).selectExpr("'hot' AS key", "id")
    joined_df = lookup_join(
        df, inline_table(spark, [("hot", 1)], "key string, n int"), ["key"]
    )
    assert largest_partition_share(joined_df) < 0.3


def test_fits_broadcast_accounts_for_string_length(spark):
    with comparing.settings(spark, {BROADCAST_BYTES: 1000}):
        assert fits_broadcast(inline_table(spark, [("short",), (None,)], "key string"))
        assert not fits_broadcast(inline_table(spark, [("x" * 1000,)], "key string"))
        assert not fits_broadcast(
            inline_table(spark, [(["x" * 1000],)], "keys array<string>")
        )


def test_anti_join_always_keeps_null_keys(spark, any_scale):
    df = inline_table(spark, [("a",), (None,), ("b",), ("A",)], "key string")
    exclusions_df = inline_table(spark, [("a",), ("a",), (None,)], "key string")
    assert_same_rows(anti_join(df, exclusions_df, "key"), [(None,), ("b",), ("A",)])
    assert anti_join(df, exclusions_df.limit(0), "key").count() == 4


def test_find_skewed_keys_returns_only_keys_above_threshold(spark, at_scale):
    df = spark.range(1000).selectExpr("if(id < 100, -1, id) AS key")
    assert list(find_skewed_keys(df, ["key"]).values()) == [5]


def test_find_skewed_keys_is_accurate_at_high_cardinality(spark):
    with comparing.settings(spark, {ROWS_PER_TASK: 1000}):
        assert find_skewed_keys(spark.range(8_000_000), ["id"]) == {}
        (num_tasks,) = find_skewed_keys(
            spark.range(8_000_000).selectExpr("if(id < 9500, -1, id) AS key"), ["key"]
        ).values()
    assert 9 <= num_tasks <= 11


def test_duplicates_are_indexed_and_spread_across_partitions(spark, at_scale):
    indexed_df = add_duplicate_index(
        inline_table(spark, [("a",), *[(None,)] * 801], "key string").coalesce(1),
        "copy",
    )
    assert_same_rows(indexed_df, [("a", 0), *((None, n) for n in range(801))])
    assert largest_partition_share(indexed_df) < 0.3


def test_salted_sort_spreads_ties_across_partitions_and_stays_sorted(spark, at_scale):
    sorted_df = sort_with_salting(
        spark.range(0, 3200, 1, 1).selectExpr("if(id % 10 = 0, id, 1500) AS value"),
        ["value"],
    )
    values = [value for (value,) in as_rows(sorted_df)]
    assert values == sorted(values)
    assert largest_partition_share(sorted_df) < 0.3


def test_first_n_rows_are_independent_of_partitioning(spark):
    df = spark.range(50).selectExpr("id % 3 AS tied", "id")
    assert as_rows(get_first_n_rows(df.repartition(7), 3, [F.desc("tied")])) == [
        (2, 2),
        (2, 5),
        (2, 8),
    ]


def test_global_row_numbers_have_no_gaps(spark, any_scale):
    values = random.Random(1).choices(range(40), k=300)
    numbered_df = add_global_row_number(
        make_repartitioned_df(spark, [(v,) for v in values], "value int"),
        ["value"],
        descending=["value"],
    )
    assert_same_rows(
        numbered_df,
        [(v, n) for n, v in enumerate(sorted(values, reverse=True), start=1)],
    )


def test_prefix_sum_carries_across_range_partitions(spark, any_scale):
    rows = [(key, n, n % 7) for key in ("a", None) for n in range(100)]
    summed_df = add_exclusive_prefix_sum(
        make_repartitioned_df(spark, rows, "key string, n int, v int"),
        ["key"],
        ["n"],
        "v",
        "before",
    )
    assert_same_rows(
        summed_df, [(*row, sum(n % 7 for n in range(row[1]))) for row in rows]
    )


def test_ties_share_a_rank_and_leave_a_gap(spark):
    df = inline_table(
        spark, [(9.0,), (9.0,), (7.0,), (7.0,), (5.0,), (None,)], "value double"
    )
    assert sorted(row.rank for row in rank_by_value(df, [], "value").collect()) == [
        1,
        1,
        3,
        3,
        5,
        6,
    ]
    assert sorted(
        row.rank for row in get_top_n_with_ties(df, [], "value", 3).collect()
    ) == [1, 1, 3, 3]


@HYPOTHESIS_SETTINGS
@given(rows=KEYED_VALUES)
def test_ranks_match_brute_force(spark, at_scale, rows):
    expected = [
        (*row, 1 + sum(o[0] == row[0] and sort_key(o) > sort_key(row) for o in rows))
        for row in rows
    ]
    df = make_repartitioned_df(spark, rows, "key string, value double")
    assert_same_rows(rank_by_value(df, ["key"], "value"), expected)
    assert_same_rows(
        get_top_n_with_ties(df, ["key"], "value", 12),
        [row for row in expected if row[2] <= 12],
    )


def test_moving_average_skips_nulls(spark):
    df = inline_table(
        spark, enumerate([1.0, 2.0, None, 4.0]), "n int, value double"
    ).withColumn("key", F.lit(1))
    averaged_df = moving_average(df, ["key"], ["n"], "value", 2, "mean").orderBy("n")
    assert [row.mean for row in averaged_df.collect()] == [1.0, 1.5, 2.0, 4.0]


@pytest.mark.parametrize("size, ties", [(1, 0), (2, 0), (30, 0), (2, 70), (30, 70)])
def test_moving_average_on_skewed_keys_matches_sequential_reference(
    spark, at_scale, size, ties
):
    rng = random.Random(size)
    keys = ["hot", "hot", "hot", None, "a"]
    values = [None, 1.0, 2.0, 8.5]
    rows = [
        (rng.choice(keys), rng.randrange(30), rng.choice(values)) for _ in range(200)
    ]
    rows += [("hot", 12, 3.0)] * ties + [
        ("hot", 29, NAN),
        ("hot", None, 4.0),
        ("light", 1, 5.0),
        ("light", None, 7.0),
    ]

    expected, values_by_key = [], {}
    for row in sorted(rows, key=sort_key):
        values_by_key.setdefault(row[0], []).append(row[2])
        window_values = [
            value for value in values_by_key[row[0]][-size:] if value is not None
        ]
        expected.append(
            (*row, sum(window_values) / len(window_values) if window_values else None)
        )

    df = make_repartitioned_df(spark, rows, "key string, time int, value double")
    assert_same_rows(
        moving_average(df, ["key"], ["time", "value"], "value", size, "mean"), expected
    )


def test_connected_components_of_chain_cycle_and_isolated_nodes(spark):
    chain = list(range(300))
    cycle = list(range(1000, 1020))
    edges = [
        *zip(chain, chain[1:], strict=False),
        *zip(cycle, cycle[1:] + cycle[:1], strict=True),
        (-5, -5),
    ]
    nodes_df = inline_table(
        spark, [(n,) for n in [*chain, *cycle, -5, -9]], "node bigint"
    )
    nodes_by_component = {}
    for row in connected_components(
        nodes_df, inline_table(spark, edges, "node bigint, neighbour bigint")
    ).collect():
        nodes_by_component.setdefault(row.component, []).append(row.node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-9],
        [-5],
        chain,
        cycle,
    ]
