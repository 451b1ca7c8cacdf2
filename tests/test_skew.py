"""Test that code paths for large or skewed data return the same results as the default paths."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from straintrace import queries
from straintrace.operators import joins, ranking
from tests.support import rows

only_large = pytest.mark.parametrize("any_size", ["large"], indirect=True)


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(table, how):
    keys = ["hot"] * 90 + ["twice", "unmatched", None] * 15 + ["cold"]
    facts_df = table(enumerate(keys), "no int, key string")
    lookup_rows = [
        ("hot", 1),
        ("twice", 2),
        ("twice", 3),
        ("cold", 4),
        ("unused", 5),
        (None, 6),
    ]
    lookup_df = table(lookup_rows, "key string, value int")
    expected = rows(facts_df.join(lookup_df, "key", how))
    assert rows(joins.lookup_join(facts_df, lookup_df, ["key"], how)) == expected


@only_large
@pytest.mark.usefixtures("any_size")
def test_duplicate_hot_key_rows_are_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    facts_df = session.range(400, numPartitions=16).select(
        expr("id div 1000").alias("id")
    )
    joined_df = joins.lookup_join(facts_df, session.range(3), ["id"])
    partition_sizes = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400 >= 2 * max(partition_sizes)


@pytest.mark.usefixtures("any_size")
def test_running_sums_match_sequential_reference(table):
    rng = random.Random(0)
    records = [
        (rng.choice(["hot"] * 4 + ["a", None]), i, rng.randrange(4)) for i in range(300)
    ]
    expected = []
    for group in ("hot", "a", None):
        group_rows = sorted(
            (row for row in records if row[0] == group), key=lambda row: -row[2]
        )
        totals = accumulate(row[2] for row in group_rows)
        expected += [
            (*row, total) for row, total in zip(group_rows, totals, strict=True)
        ]
    df = table(records, "name string, no int, weight int")
    sums_df = ranking.with_running_sums(
        df, ["name"], [desc("weight"), "no"], {"sum": col("weight")}
    )
    assert rows(sums_df) == rows(expected)


@pytest.mark.usefixtures("any_size")
def test_row_number_is_global_without_partition_columns(table):
    letters_df = table([(letter,) for letter in "dbZeac"], "letter string")
    assert rows(ranking.with_row_number(letters_df, [], ["letter"], "no")) == [
        (letter, row_number) for row_number, letter in enumerate("Zabcde", start=1)
    ]
