"""Marts must share a single shuffle by customer and match independently computed marts."""

import pytest
from pyspark.sql import functions as F

from tests.support import executed_operators
from tillroll.functions.ids import compact_id_sql, text_id_sql
from tillroll.operators import rfm, sales
from tillroll.plans.build import refresh_marts
from tillroll.sources.exports import Exports
from tillroll.sources.warehouse import FACT, MARTS, Warehouse


def make_warehouse(exports: Exports, folder, articles_df=None) -> Warehouse:
    warehouse = Warehouse(exports.spark, str(folder))
    warehouse.replace(FACT, exports.sales)
    warehouse.replace(
        "dim_article", exports.articles if articles_df is None else articles_df
    )
    return warehouse


def test_compact_ids_round_trip_and_halve_hex_id_size(spark):
    # Synthetic IDs.
    ids = [
        "0f" * 32,
        "ab",
        "AB",
        "aB",
        "0ab",
        "00ab",
        "a\n",
        "ab\n",
        "ab  ",
        "zz",
        "ë",
        "\x01\xab",
        "",
        None,
    ]
    compact_df = spark.createDataFrame(zip(ids), "id string").withColumn(
        "compact", F.expr(compact_id_sql("id"))
    )
    rows = compact_df.withColumn("back", F.expr(text_id_sql("compact"))).collect()
    assert [row.back for row in rows] == ids
    assert len(rows[0].compact) == 33 and rows[-1].compact is None


def test_marts_do_not_reshuffle_customers_when_articles_exceed_broadcast_threshold(
    spark, shop, tmp_path, monkeypatch
):
    session, shuffle_counts = spark.newSession(), {}
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    warehouse = make_warehouse(Exports(session, shop.folder), tmp_path)

    def record_customer_shuffles(_, mart, df) -> None:
        shuffles = executed_operators(df, "ShuffleExchangeExec")
        shuffle_counts[mart] = sum(
            "customer_id" in list(shuffle.schema().fieldNames()) for shuffle in shuffles
        )

    monkeypatch.setattr(Warehouse, "replace", record_customer_shuffles)
    refresh_marts(warehouse)
    assert shuffle_counts == dict.fromkeys(MARTS, 0)
