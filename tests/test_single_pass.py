"""Test that transformations avoid redundant writes and joins."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from chairside.operators import numbering
from chairside.operators.joins import salted_lookup_join
from chairside.sources.tables import store
from chairside.stats import regression
from chairside.warehouse import facts
from chairside.warehouse.model import LOOKUP_DIMENSIONS, LiveTables
from tests.datasets import write_tables
from tests.support import create_df, rows_of


def test_stored_payments_get_consecutive_ids_without_rewrite_despite_refunds(
    spark, tmp_path
):
    payments = [
        {"total_cobro": amount} for amount in ("-5", "10", "0", "10", "n/d", "-1", "30")
    ]
    tables = LiveTables(spark, write_tables(tmp_path, payments=payments)).with_lookups()
    gold_df = store(
        facts.sort_collections_first(tables["cobros_gold"].repartition(2)),
        f"{tmp_path}/gold",
    )
    with mock.patch.object(
        numbering, "materialize", side_effect=AssertionError("written again")
    ):
        fact_df = facts.fact_payments(
            gold_df, *[tables[name] for name in LOOKUP_DIMENSIONS], stored=True
        )
    ids, amounts = zip(*rows_of(fact_df.select("id_fact", "ingreso")))
    assert (ids, sorted(amounts)) == ((1, 2, 3), [10, 10, 30])


def test_hot_key_detection_evaluates_only_base_dataframe(spark):
    base_df = spark.range(30).select((F.col("id") % 2).alias("key"))
    failing_df = base_df.filter(F.raise_error("ran while planning").isNull())
    df = salted_lookup_join(
        failing_df,
        create_df(spark, "key long, name string", [(1, "odd")]),
        ["key"],
        5,
        base=base_df,
    )
    assert df.columns == ["key", "name"]


@pytest.mark.parametrize(
    "totals, line",
    [
        ([(1.0, 2, 10.0), (3.0, 1, 9.0), (9.0, 0, None)], (3, 2.0, 3.0)),
        ([(1.0, 2, 10.0), (9.0, 0, None)], (2, None, None)),
        ([], (0, None, None)),
    ],
)
def test_linear_regression_fits_preaggregated_totals(spark, totals, line):
    fit_df = regression.fit_linear_to_totals(
        create_df(spark, "x double, rows long, total double", totals), "x", origin=2.0
    )
    assert tuple(fit_df.first()) == pytest.approx(line)
