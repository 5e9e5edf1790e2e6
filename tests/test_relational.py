"""Test skew-resistant joins, ranks, windows and quantiles against plain Python."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from talkmart.operators.relational import ranking, sequences, skew
from tests.builders import frame
from tests.comparison import assert_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

_random = random.Random(1)
_KEYS = ["hot"] * 400 + [None] * 100 + [f"key{n % 40}" for n in range(100)]

# (id, key, value), sorted by id
ROWS = [
    (7 * n - 50, key, _random.randrange(-20, 200))
    for n, key in enumerate(_random.sample(_KEYS, len(_KEYS)))
]


@pytest.fixture
def rows(spark):
    return frame(spark, "id bigint, key string, value bigint", ROWS[::-1])


def group_rows_by_key() -> dict:
    groups = defaultdict(list)
    for row in ROWS:
        groups[row[1]].append(row)
    return groups


def largest_task_share(df, partition_col) -> float:
    sizes = [size for _, size in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


def test_find_hot_keys_returns_only_skewed_keys(rows):
    assert len(skew.find_hot_keys(rows, ["key"])) == 2
    assert skew.find_hot_keys(rows, ["id"]) == {}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_distributes_hot_keys_without_losing_rows(spark, rows, how):
    names = {"hot": "h", "key1": "k", "unused": "u"}
    lookup = frame(spark, "key string, name string", [*names.items(), (None, "never")])
    joined = skew.lookup_join(rows, lookup, ["key"], ["id"], how)
    expected = [
        (n, names.get(key)) for n, key, _ in ROWS if how == "left" or key in names
    ]
    assert_rows(joined.select("id", "name"), expected)
    assert largest_task_share(joined, F.spark_partition_id()) < 0.4


def test_lookup_join_matches_int_and_bigint_keys(spark):
    facts = frame(spark, "id bigint, key bigint", [(n, 5) for n in range(50)])
    lookup = frame(spark, "key int, name string", [(5, "five")])
    assert skew.lookup_join(facts, lookup, ["key"], ["id"]).count() == 50


def test_lookup_join_rejects_full_outer_join(rows):
    with pytest.raises(ValueError, match="'inner' or 'left'"):
        skew.lookup_join(rows, rows, ["key"], ["id"], "full")


def test_latest_per_key_preserves_all_columns(rows):
    expected = [group[-1] for group in group_rows_by_key().values()]
    assert_rows(ranking.latest_per_key(rows, ["key"], ["id"]), expected)


def test_top_k_per_group(rows):
    expected = [
        (*row, rank)
        for group in group_rows_by_key().values()
        for rank, row in enumerate(sorted(group, key=lambda row: -row[2])[:2], start=1)
    ]
    assert_rows(
        ranking.top_k_per_group(rows, ["key"], [F.desc("value"), "id"], 2), expected
    )


def test_ranks_are_consecutive_across_partitions(rows):
    sorted_rows = sorted(ROWS, key=lambda row: -row[2])
    expected = [(*row, rank) for rank, row in enumerate(sorted_rows, start=2**40)]
    assert_rows(
        ranking.with_rank(rows, [F.desc("value"), "id"], "rank", 2**40), expected
    )


def test_hot_key_is_split_across_range_partitions(rows):
    partitioned = ranking.range_partition(rows, ["key", "id"])
    assert largest_task_share(partitioned, ranking.PARTITION_ID) < 0.4


def test_previous_row_is_found_across_partitions(rows):
    expected = [
        (row[0], previous and previous[2])
        for group in group_rows_by_key().values()
        for row, previous in zip(group, [None, *group], strict=False)
    ]
    lagged = sequences.with_previous(rows, ["key"], ["id"], ["value"])
    assert_rows(lagged.select("id", "previous.value"), expected)


def test_running_sums_accumulate_across_partitions(rows):
    expected = []
    for group in group_rows_by_key().values():
        sums = list(accumulate(value for _, _, value in group))
        expected += [
            (*row, running_sum, sums[-1])
            for row, running_sum in zip(group, sums, strict=True)
        ]
    args = rows, ["key"], ["id"], ["value"]
    assert_rows(sequences.with_partitioned_running_sums(*args), expected)
    assert_rows(sequences.with_running_sums(*args), [row[:-1] for row in expected])
