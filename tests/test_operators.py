"""Compare the generic operators with brute-force results; one hot key has a third of the rows."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from reelmart.errors import MissingInputError
from reelmart.operators import cleaning, skew
from reelmart.operators.as_of import as_of_join
from reelmart.operators.batches import split_by_arrival
from reelmart.operators.forest import forest_depths
from reelmart.operators.ordered import OrderedGroups, rank_first_rows
from reelmart.operators.profiling import profile_table, find_duplicate_keys
from reelmart.operators.quantiles import exact_quantiles
from reelmart.operators.ranking import first_per_key, label_order
from reelmart.operators.tallies import merge_tallies, signed_tally, tally, with_means
from tests.support import assert_rows_equal, create_df, make_timestamp

COLUMNS = "key string, place bigint, value bigint"


@pytest.fixture(scope="module")
def records():
    choice = random.Random(0).choice
    return [
        (
            choice(["hot", choice([None, "warm"]), f"k{choice(range(60))}"]),
            place,
            choice([None, *range(9)]),
        )
        for place in range(300)
    ]


def group_by_key(records):
    groups = defaultdict(list)
    for record in records:
        groups[record[0]].append(record)
    return groups


def test_split_hot_keys_preserves_all_rows(spark, hot_keys, records):
    split = skew.split_hot_keys(create_df(spark, COLUMNS, records), ["key"])
    expected = {key for key, group in group_by_key(records).items() if len(group) > 5}
    assert {row.key for row in split.hot.collect()} == expected >= {"hot", None}
    assert_rows_equal(split.rows(), records)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_native_join_when_hot_key_limit_is_exceeded(
    spark, hot_keys, records, monkeypatch, how
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    df = create_df(spark, COLUMNS, records)
    lookup_df = create_df(
        spark, "key string, extra bigint", [("hot", 1), ("warm", 2), ("k3", 3)]
    )
    assert_rows_equal(
        skew.lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_lookup_join_matches_hot_keys_across_join_key_types(spark, hot_keys):
    df = spark.range(9).selectExpr("7L AS key")
    lookup_df = spark.range(1).selectExpr("int(7) AS key", "'found' AS extra")
    assert_rows_equal(skew.lookup_join(df, lookup_df, ["key"]), [(7, "found")] * 9)


def test_many_to_many_left_join(spark, hot_keys, records):
    right_df = create_df(spark, COLUMNS, records)
    left_df = create_df(
        spark, "key string", [("hot",), ("hot",), ("k3",), ("absent",), (None,)]
    )
    assert_rows_equal(
        skew.many_to_many_left_join(left_df, right_df, ["key"]),
        left_df.join(right_df, "key", "left"),
    )


def test_window_functions_span_range_partitions(spark, hot_keys, records):
    split = skew.split_hot_keys(create_df(spark, COLUMNS, records), ["key"])
    groups = OrderedGroups.of(split, [desc("place")])
    assert groups.sliced.filter("key = 'hot'").select("_range").distinct().count() > 1

    expected = []
    for group in group_by_key(records).values():
        running_sum, previous = 0, None
        total = sum(place for _, place, _ in group)
        for row_number, (key, place, value) in enumerate(reversed(group), start=1):
            running_sum += place
            expected.append(
                (key, place, value, row_number, running_sum, total, previous)
            )
            previous = previous if value is None else value
    result = (
        groups.row_number("number")
        .running_sum("running", col("place"))
        .total("total", col("place"))
        .previous("previous", col("value"))
    )
    assert_rows_equal(result.rows(), expected)


def test_hot_group_ranges_stay_in_separate_tasks_with_aqe_coalescing(spark, hot_keys):
    groups = OrderedGroups.all_large(
        spark.range(400).selectExpr("'a' AS key", "id"), ["key"], ["id"]
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    windowed_df = (
        groups.previous("before", col("id")).running_sum("total", col("id")).rows()
    )
    rows = windowed_df.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < 150


def test_previous_value_forward_fills_across_all_null_ranges(spark, hot_keys):
    df = create_df(
        spark, COLUMNS, [("a", place, 7 if place == 0 else None) for place in range(40)]
    )
    filled_df = (
        OrderedGroups.all_large(df, [], ["place"]).previous("seen", col("value")).rows()
    )
    assert_rows_equal(filled_df.select("seen"), [(None,)] + [(7,)] * 39)


@pytest.mark.parametrize("count", [3, 100])
def test_rank_first_rows_returns_top_n(spark, hot_keys, records, count):
    top_df = rank_first_rows(
        create_df(spark, COLUMNS, records), [desc("place")], count, "number"
    )
    assert_rows_equal(
        top_df.select("place", "number"),
        [(299 - index, index + 1) for index in range(count)],
    )


@pytest.mark.parametrize("quantile", [0.0, 0.75, 1.0])
def test_exact_quantiles_match_numpy(spark, hot_keys, records, quantile):
    records = records + [("blank", place, None) for place in range(9)]

    def compute_quantile(values):
        non_null_values = [value for value in values if value is not None]
        return (
            float(np.quantile(non_null_values, quantile)) if non_null_values else None
        )

    split = skew.split_hot_keys(create_df(spark, COLUMNS, records), ["key"])
    result_df = exact_quantiles(
        split, {"p": "place", "v": "value"}, quantile, [F.count("*").alias("n")]
    )
    columns_by_key = {
        key: list(zip(*group)) for key, group in group_by_key(records).items()
    }
    assert_rows_equal(
        result_df,
        [
            (key, len(keys), compute_quantile(p), compute_quantile(v))
            for key, (keys, p, v) in columns_by_key.items()
        ],
    )


def test_as_of_join(spark, hot_keys, records):
    choice = random.Random(1).choice
    events = [
        (choice(["hot", "k3", "absent", None]), choice([None, *range(300)]))
        for _ in range(80)
    ]
    events += [("hot", 150)] * 40

    def lookup_as_of(key, time):
        candidates = [
            row
            for row in records
            if key and time is not None and row[0] == key and row[1] <= time
        ]
        return candidates[-1][1:] if candidates else (None, None)

    joined_df = as_of_join(
        create_df(spark, "key string, time bigint", events),
        create_df(spark, COLUMNS, records),
        ["key"],
        "time",
        "place",
    )
    assert_rows_equal(joined_df, [(*event, *lookup_as_of(*event)) for event in events])


def test_inner_join_handles_hot_keys_on_either_side(spark, hot_keys):
    key_counts = {
        "left": (9, 2),
        "right": (1, 8),
        "both": (7, 6),
        "neither": (2, 2),
        "lone": (9, 0),
    }
    left_rows, right_rows = (
        [
            (key, n // 2)
            for key, counts in key_counts.items()
            for n in range(counts[side])
        ]
        + [(None, 0)] * 6
        for side in (0, 1)
    )
    left_df = create_df(spark, "key string, a bigint", left_rows)
    joined_df = skew.many_to_many_join(
        left_df, create_df(spark, "key string, b bigint", right_rows), ["key"]
    )
    expected = [
        (key, a, b)
        for key, a in left_rows
        for right_key, b in right_rows
        if key and key == right_key
    ]
    assert joined_df.columns == ["key", "a", "b"]
    assert_rows_equal(joined_df, expected)


def test_salting_spreads_hot_key_across_partitions(spark, hot_keys):
    left_df = spark.range(200).selectExpr("'hot' AS key", "id")
    right_df = create_df(
        spark, "key string, partner bigint", [("hot", 1), ("hot", 2)]
    ).hint("merge")
    joined_df = skew.split_hot_keys(left_df, ["key"]).pair(right_df).rows()
    partition_ids = [
        partition_id
        for (partition_id,) in joined_df.selectExpr("spark_partition_id()").collect()
    ]
    assert len(partition_ids) == 400 and len(set(partition_ids)) > 1


def test_forest_depths_with_hot_key_ancestor(spark, hot_keys):
    leaves = range(10, 50, 2)
    nodes = [(0, 1, None), (0, 3, 1), (0, 5, 3), *((0, leaf, 5) for leaf in leaves)]
    depths_df = forest_depths(
        create_df(spark, "scope bigint, node bigint, parent bigint", nodes)
    )
    assert_rows_equal(
        depths_df, [(0, 1, 1), (0, 3, 2), (0, 5, 3), *((0, leaf, 4) for leaf in leaves)]
    )


def test_forest_depths(spark):
    shuffled_ids = random.Random(2).sample(range(-20, 20), 40)
    parents = {
        "in order": {1: None} | {node: node - 1 for node in range(2, 50)},
        "shuffled": {shuffled_ids[0]: None}
        | {b: a for a, b in itertools.pairwise(shuffled_ids)},
        "broken": {
            1: None,
            2: 1,
            4: 3,
            5: 4,
            6: 7,
            7: 6,
            8: 7,
            9: 9,
            10: 2,
            11: 10,
            12: None,
        },
    }

    def compute_depth(tree, node):
        for depth in range(1, len(tree) + 1):
            if node not in tree:
                return None
            if (node := tree[node]) is None:
                return depth
        return None

    nodes = [(scope, *edge) for scope, tree in parents.items() for edge in tree.items()]
    expected = [
        (scope, node, compute_depth(parents[scope], node)) for scope, node, _ in nodes
    ]
    depths_df = forest_depths(
        create_df(spark, "scope string, node bigint, parent bigint", nodes), 8
    )
    assert_rows_equal(depths_df, [row for row in expected if row[2]])


def test_first_per_key_keeps_entire_row(spark, records):
    deduplicated_df = first_per_key(
        create_df(spark, COLUMNS, records), ["key"], ["place"]
    )
    assert_rows_equal(
        deduplicated_df, [group[0] for group in group_by_key(records).values()]
    )


def test_label_order_puts_unknown_labels_last(spark):
    df = create_df(spark, "size string", [("odd",), ("large",), ("small",)])
    sorted_rows = df.orderBy(label_order("size", ["small", "large"])).collect()
    assert [row.size for row in sorted_rows] == ["small", "large", "odd"]


def test_equal_decimal_means_have_no_floating_point_drift(spark):
    ratings = {"a": [0.1, 0.2, 0.3], "b": [0.2], "c": [0.3, 0.2, 0.1] * 7}
    rows = [(key, rating, None) for key, values in ratings.items() for rating in values]
    titles_df = create_df(
        spark, "key string, average_rating double, num_votes bigint", rows
    )
    means = (
        with_means(tally(titles_df, "key"))
        .select("mean_rating", "mean_votes")
        .collect()
    )
    assert set(means) == {(0.2, None)}


def test_retractions_cancel_without_precision_loss(spark):
    rows = [(1, 1, 7.123456789, 3), (2, 1, 8e15, 2**53 - 1), (3, -1, 8e15, 2**53 - 1)]
    schema = "batch bigint, sign bigint, average_rating double, num_votes bigint"
    totals_df = with_means(
        merge_tallies(signed_tally(create_df(spark, schema, rows), "batch"))
    )
    assert_rows_equal(
        totals_df.select("title_count", "mean_rating", "mean_votes"),
        [(1, 7.123456789, 3.0)],
    )


def test_conform_columns_adds_drops_reorders_and_casts(spark):
    df = create_df(
        spark,
        "extra string, n string, name string",
        [("x", "7.0", ""), ("x", "?", " ")],
    )
    conformed_df = cleaning.conform_columns(
        df, {"name": "string", "n": "bigint", "new": "double"}
    )
    assert conformed_df.dtypes == [
        ("name", "string"),
        ("n", "bigint"),
        ("new", "double"),
    ]
    assert_rows_equal(conformed_df, [(None, 7, None), (" ", None, None)])


@pytest.mark.parametrize("limit, kept", [(0, 3), (1, 2), (2, 3)])
def test_zero_missing_field_limit_disables_filter(spark, limit, kept):
    df = create_df(spark, "a bigint, b bigint", [(1, 1), (1, None), (None, None)])
    assert cleaning.filter_max_missing(df, limit, ["a", "b"]).count() == kept


def test_require_columns_reports_all_missing_columns():
    with pytest.raises(MissingInputError, match="b, c"):
        cleaning.require_columns(["a"], ["a", "b", "c"], "the input")


def test_find_duplicate_keys_ignores_null_keys(spark):
    df = create_df(spark, "key string", [("a",), ("a",), ("b",), (None,), (None,)])
    assert_rows_equal(find_duplicate_keys(df, ["key"]), [("a", 2)])


def test_missing_percent_rounds_half_to_even(spark):
    df = spark.range(800).selectExpr(
        "IF(id < 1, '', 'x') AS a", "IF(id < 3, NULL, 'x') AS b"
    )
    profile_df = profile_table(df, "table", ["a", "b"])
    columns = ("column_name", "missing_percent", "sort_position")
    assert_rows_equal(profile_df.select(*columns), [("b", 0.38, 1), ("a", 0.12, 2)])


def test_arrival_batches_contain_each_row_exactly_once_in_order(spark):
    timestamps = [make_timestamp(hours) for hours in (0, 0, 0.0001, 5, 20, 29.9999, 30)]
    batches = split_by_arrival(
        create_df(spark, "at timestamp_ntz", zip(timestamps)), "at", 3
    )
    assert [
        row.at for batch in batches for row in sorted(batch.collect())
    ] == timestamps
