"""Test the generic operators against pure Python reference implementations."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plumeline.operators import joins
from plumeline.operators.components import connected_components
from plumeline.operators.dedup import keep_first, keep_last
from plumeline.operators.medians import exact_medians, unpivot_measures, approx_median
from plumeline.operators.numbering import with_sorted_row_numbers
from plumeline.operators.series import with_run_ids, forward_fill_gaps
from tests.support import reference_components, day, make_df, collect_sorted

VALUES = "measure string, value double, weight long"


@pytest.mark.parametrize(
    "order", [["id"], ["id", "id"]], ids=["one column", "several columns"]
)
def test_deduplication_keeps_whole_row_without_coalescing_nulls(spark, order):
    rows = [
        ("a", 2, 1.0, None),
        ("a", 1, None, "x"),
        (None, 4, 2.0, "y"),
        (None, 3, 3.0, "z"),
    ]
    df = make_df(
        spark, "key string, id long, `pm2.5` double, note string", rows
    ).repartition(3)
    deduplicated = keep_first(df, ["key"], order, count_as="rows")
    assert collect_sorted(deduplicated) == [
        (None, 3, 3.0, "z", 2),
        ("a", 1, None, "x", 2),
    ]
    assert collect_sorted(keep_last(df, ["key"], order)) == [
        (None, 4, 2.0, "y"),
        ("a", 2, 1.0, None),
    ]


@pytest.fixture
def skewed_facts(spark):
    """Return a fact table where a third of the rows have key 0 and another third a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 50)
    return spark.range(6000).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed_facts, no_broadcast, how):
    lookup = make_df(
        spark, "key long, tag string", [(0, "a"), (0, "b"), (7, "c"), (None, "d")]
    )
    salted = joins.salted_join(skewed_facts, lookup, ["key"], ["id"], how)
    assert collect_sorted(salted) == collect_sorted(
        skewed_facts.join(lookup, "key", how)
    )


def test_large_lookup_distributes_hot_keys_evenly(
    spark, skewed_facts, no_broadcast, many_partitions
):
    lookup = joins.Lookup(spark.range(50).toDF("key"), ["key"])
    joined = lookup.attach(skewed_facts, spread_by=["id"])
    partition_sizes = Counter(
        row[0] for row in joined.select(F.spark_partition_id()).collect()
    )
    assert not lookup.fits_broadcast
    assert max(partition_sizes.values()) < 6000 / 6


def test_lookup_size_estimate_accounts_for_string_length(spark, configure):
    configure(joins.BROADCAST_LIMIT_SETTING, 1000)
    short_key_df, long_key_df = (
        make_df(spark, "key string", [("k" * size,)]) for size in (10, 2000)
    )
    assert joins.Lookup(short_key_df, ["key"]).fits_broadcast
    assert not joins.Lookup(long_key_df, ["key"]).fits_broadcast


def test_median_of_even_count_averages_middle_values(spark):
    df = make_df(
        spark, "x double, y double", [(x, None) for x in (1.0, 2.0, 3.0, 10.0, None)]
    )
    assert collect_sorted(exact_medians(unpivot_measures(df, ["x", "y"]))) == [
        ("x", 4, 2.5)
    ]


def test_median_is_exact_above_distinct_value_limit(spark):
    rng = random.Random(1)
    values = [("weighted", rng.gauss(0, 9), rng.randrange(1, 5)) for _ in range(3000)]
    values += [
        ("two_camps", sign * (5 + rng.random()), 1)
        for sign in (-1, 1)
        for _ in range(700)
    ]
    values += [("one_heavy", float(n), 900 if n == 790 else 1) for n in range(800)]
    expanded = {}
    for measure, value, weight in values:
        expanded.setdefault(measure, []).extend([value] * weight)
    expected = sorted(
        (name, len(samples), statistics.median(samples))
        for name, samples in expanded.items()
    )
    assert (
        collect_sorted(exact_medians(make_df(spark, VALUES, values), max_distinct=2))
        == expected
    )


def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions):
    numbers = random.Random(2).sample(range(10_000), 500)
    df = make_df(spark, "n long", [(n,) for n in numbers])
    expected = [
        (n, row_number) for row_number, n in enumerate(sorted(numbers), start=1)
    ]
    assert collect_sorted(with_sorted_row_numbers(df, ["n"], "place")) == expected


def test_forward_fill_covers_gaps_without_extending_series(spark):
    series = make_df(
        spark, "key string, date date", [("a", day(1)), ("a", day(4)), ("b", day(2))]
    )
    expected = [("a", 1, 0), ("a", 2, 1), ("a", 3, 2), ("a", 4, 0), ("b", 2, 0)]
    assert collect_sorted(forward_fill_gaps(series, "key")) == [
        (k, day(n), d) for k, n, d in expected
    ]


@pytest.mark.parametrize(
    ("max_step", "runs"), [(None, [1, 1, 1, 2, 2]), (1, [1, 1, 2, 3, 3])]
)
def test_run_id_increments_on_value_change_or_date_gap(spark, max_step, runs):
    rows = [
        ("a", day(n), value)
        for n, value in [(1, 5), (2, 5), (4, 5), (5, None), (6, None)]
    ]
    series = make_df(spark, "key string, date date, value int", rows)
    numbered = with_run_ids(series, "key", same=["value"], max_step_days=max_step)
    assert [run for _, run in collect_sorted(numbered, "date", "run")] == runs


def test_connected_components_handle_long_chains_and_duplicate_edges(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(300)]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(120)]
    edges += [(b, a) for a, b in edges[::7]]
    components = {}
    for node, label in connected_components(
        make_df(spark, "a long, b long", edges)
    ).collect():
        components.setdefault(label, []).append(node)
    nodes = {node for edge in edges for node in edge}
    assert sorted(map(sorted, components.values())) == reference_components(
        nodes, edges
    )


@pytest.mark.parametrize(
    ("size", "error"), [(3, 0), (498, 0), (499, 0), (1_000_000, 1200)]
)
def test_approx_median_is_within_error_bound(spark, size, error):
    shuffled = spark.range(size).select((F.col("id") * 7919 % size).alias("value"))
    assert (
        abs(shuffled.agg(approx_median("value")).first()[0] - (size - 1) / 2) <= error
    )
