"""Tests for running aggregates and ranks computed over range partitions."""

from collections import Counter
from itertools import accumulate

from pyspark.sql.functions import desc

from citeloom.operators.ordering import rank_per_group, running_max, running_totals
from tests.support.comparing import collect_sorted_rows


def test_running_totals_carry_across_range_partitions(spark):
    amounts = [(position, position % 7 - 2) for position in range(200)]
    df = spark.createDataFrame(amounts[::-1], "place int, amount int")
    cumulative_df, totals = running_totals(df, ["place"], so_far="amount")
    expected = list(accumulate(amount for _, amount in amounts))
    assert [
        running_total for *_, running_total in collect_sorted_rows(cumulative_df)
    ] == expected
    assert totals == {"so_far": expected[-1]}


def test_running_max_carries_across_all_null_partitions(spark):
    values = {20: 5, 30: 9, 180: 7, 190: 11}
    df = spark.createDataFrame(
        [(n, values.get(n)) for n in range(200)], "place int, value int"
    )
    expected = [None] * 20 + [5] * 10 + [9] * 160 + [11] * 10
    assert collect_sorted_rows(running_max(df, ["place"], "value")) == list(
        enumerate(expected)
    )


def test_ranks_continue_when_group_spans_multiple_partitions(spark):
    team_scores = [(0 if score % 4 else score % 11 - 5, score) for score in range(300)]
    df = spark.createDataFrame(team_scores, "team bigint, score int")
    team_counts, expected = Counter(), []
    for team, score in team_scores[::-1]:
        team_counts[team] += 1
        expected.append((team, score, team_counts[team]))
    assert collect_sorted_rows(rank_per_group(df, "team", [desc("score")])) == sorted(
        expected
    )
    assert rank_per_group(df.limit(0), "team", ["score"]).isEmpty()
