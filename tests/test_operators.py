"""Test the operators against plain Python reference results, using multi-partition data."""

import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from chairside.operators import aggregates, joins, numbering
from chairside.operators.components import connected_components
from chairside.operators.quantiles import exact_quantiles
from chairside.operators.reuse import materialize
from chairside.session import session_settings
from tests.support import LARGE_DATA_CONFIG, final_plan, create_df, sort_rows, rows_of


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONFIG):
        yield


@pytest.fixture
def chance():
    return random.Random(1)


def test_row_ids_are_consecutive_for_duplicate_rows(spark):
    duplicates_df = spark.range(500, numPartitions=7).select(
        F.lit("same").alias("text")
    )
    assert rows_of(numbering.with_row_ids(duplicates_df, "id")) == [
        (i, "same") for i in range(1, 501)
    ]


def test_stored_row_ids_are_stable_across_file_splits(spark, tmp_path):
    spark.range(6000, numPartitions=3).write.option("parquet.block.size", 1024).parquet(
        f"{tmp_path}/table"
    )

    def read_with_row_ids():
        return rows_of(
            numbering.with_row_ids(
                spark.read.parquet(f"{tmp_path}/table"), "row", stored=True
            )
        )

    unsplit_rows = read_with_row_ids()
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert read_with_row_ids() == unsplit_rows == [(i + 1, i) for i in range(6000)]


def test_stored_row_ids_raise_on_gaps_from_filtering(spark):
    filtered_df = materialize(spark.range(100, numPartitions=1)).filter("id > 50")
    with pytest.raises(Exception, match="rows were removed"):
        numbering.with_row_ids(filtered_df, "row", stored=True).collect()


def test_surrogate_keys_use_code_point_order_with_nulls_last(spark, chance):
    words = [None, "", " b", "B", "a", "ñ", "ｚ", "🦷", *[str(i) for i in range(300)]]
    chance.shuffle(words)
    keyed_df = numbering.with_surrogate_keys(
        create_df(spark, "word string", zip(words)), "key", ["word"]
    )
    assert rows_of(keyed_df) == [
        (key, word) for key, (word,) in enumerate(sort_rows(zip(words)), 1)
    ]


def test_rank_is_equal_for_ties_and_restarts_per_group(spark, chance):
    rows = [(chance.choice("ab"), chance.randrange(40)) for _ in range(400)]
    scores_df = create_df(spark, "band string, score int", rows)
    expected = [
        (band, score, 1 + sum(b == band and s > score for b, s in rows))
        for band, score in rows
    ]
    assert rows_of(
        numbering.with_rank(scores_df, "rank", [F.desc("score")], by=["band"])
    ) == sorted(expected)


def test_running_totals_accumulate_across_range_partitions(spark, chance):
    amounts = [chance.randint(-50, 100) for _ in range(300)]
    steps_df = create_df(spark, "step int, amount int", enumerate(amounts))
    totals_df = numbering.with_running_totals(
        steps_df, [F.asc("step")], total=F.col("amount")
    )
    assert [total for _, _, total in rows_of(totals_df)] == list(accumulate(amounts))


def test_first_per_key_keeps_rows_intact_and_sorts_nulls_last(spark):
    rows = [
        (1, "a", "z", 2),
        (1, None, "a", 1),
        (1, "b", "y", 1),
        (1, "b", None, 1),
        (None, "x", "x", None),
    ]
    df = create_df(spark, "key int, left string, right string, lote int", rows)
    assert rows_of(aggregates.first_per_key(df, ["key"], ["lote"])) == [
        rows[2],
        rows[4],
    ]


def test_insert_if_absent_skips_existing_keys_and_duplicates(spark):
    existing_df = create_df(spark, "key int, value string", [(1, "a"), (None, "n")])
    incoming_df = create_df(
        spark, "key int, value string", [(1, "z"), (2, "c"), (2, "b"), (None, "m")]
    )
    assert rows_of(joins.unseen_rows(existing_df, incoming_df, ["key"])) == [(2, "b")]


def test_large_table_is_prefiltered_by_keys_of_small_batch(spark):
    incoming_df = create_df(spark, "id long", [(5,), (5,), (None,), (5000,)])
    existing_df = spark.range(1000).union(incoming_df.filter("id IS NULL"))
    assert (
        joins.prefilter_by_incoming_keys(existing_df, incoming_df, ["id"])
        is existing_df
    )
    with session_settings(spark, {joins.BROADCAST_LIMIT: "1000"}):
        assert rows_of(
            joins.prefilter_by_incoming_keys(existing_df, incoming_df, ["id"])
        ) == [(5,), (None,)]
        assert rows_of(joins.unseen_rows(existing_df, incoming_df, ["id"])) == [(5000,)]


def test_expand_copies_assigns_unique_indexes_across_chunks(spark):
    counts = {"none": 0, "one": 1, "chunk": 10, "more": 11, "many": 95}
    copies_df = aggregates.expand_copies(
        create_df(spark, "word string, n long", counts.items()), "n", chunk=10
    )
    assert rows_of(copies_df) == sorted(
        (word, i + 1) for word, n in counts.items() for i in range(n)
    )


def test_lookup_join_broadcasts_only_below_threshold(spark):
    df = spark.range(50)
    lookup_df = spark.range(10).withColumn("text", F.lit("x" * 1000))
    for threshold, strategy in (("20000", "BroadcastHashJoin"), ("5000", "_salt")):
        with session_settings(spark, {joins.BROADCAST_LIMIT: threshold}):
            plan = final_plan(joins.lookup_join(df, lookup_df, ["id"]))
        assert strategy in next(line for line in plan.splitlines() if "Join" in line)


@pytest.mark.parametrize("hot_key", [5, None])
def test_salted_join_distributes_hot_key_without_dropping_rows(spark, hot_key):
    join_key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    skewed_df = spark.range(6400, numPartitions=32).select(join_key.alias("key"))
    lookup_df = spark.range(3000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = joins.salted_lookup_join(
        skewed_df, lookup_df, ["key"], rows_per_salt=100
    )

    assert rows_of(joined_df) == rows_of(skewed_df.join(lookup_df, "key", "left"))
    partition_sizes = Counter(joined_df.select(F.spark_partition_id()).collect())
    assert max(partition_sizes.values()) < 6400 / 4


@pytest.mark.parametrize("size", [1, 2, 5, 2000])
def test_quantiles_match_numpy(spark, chance, size):
    samplers = [
        lambda: 4550,
        lambda: chance.randint(-9, 9),
        lambda: 10**12 + chance.randrange(500),
    ]
    values = [Decimal(chance.choice(samplers)()) / 100 for _ in range(size)]
    counts_df = aggregates.value_counts(
        create_df(spark, "amount decimal(18,2)", zip([*values, None])), "amount"
    )
    probabilities = {"low": 0, "q25": 0.25, "median": 0.5, "p90": 0.9, "high": 1}
    actual = [
        float(value) for value in exact_quantiles(counts_df, **probabilities).first()
    ]
    assert actual == pytest.approx(
        np.quantile(np.array(values, float), list(probabilities.values())), abs=1e-5
    )


def test_connected_components_handles_long_chain_and_large_star(spark, chance):
    chain = [f"c{i:04d}" for i in range(600)]
    chance.shuffle(chain)
    spokes = [f"s{i:03d}" for i in range(200)]
    edges = [
        *pairwise(chain),
        *[("z", spoke) for spoke in spokes],
        ("x", "y"),
        ("y", "x"),
        ("w", "w"),
        ("v", None),
    ]
    expected = (
        {node: "c0000" for node in chain}
        | {node: "s000" for node in [*spokes, "z"]}
        | {"y": "x"}
    )

    components_df = connected_components(
        create_df(spark, "one string, other string", edges), links_per_task=200
    )
    assert rows_of(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
