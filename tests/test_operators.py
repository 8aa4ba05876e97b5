"""Small operators on rows built here, odd ones included."""

from decimal import Decimal

from defecta.config import AS_WRITTEN_CONFIG, DEFAULT_CONFIG
from defecta.operators.aggregates import count_copies, distinct_products
from defecta.plans.mart import select_stock_measure


def test_distinct_products_keeps_each_pair_once_nulls_included(spark):
    rows = [(1, "A"), (1, "A"), (1, "B"), (2, None), (2, None), (None, "A")]
    df = spark.createDataFrame(rows, "group_code int, item_code string")
    got = sorted(distinct_products(df).collect(), key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))
    assert [tuple(r) for r in got] == [(1, "A"), (1, "B"), (2, None), (None, "A")]


def _measures(spark):
    d = DEFAULT_CONFIG
    rows = [
        (d.db_label_other, d.central_ab, Decimal("1"), Decimal("2"), Decimal("3")),
        (d.db_label_db, d.regional_ab, Decimal("1"), Decimal("2"), Decimal("3")),
        (d.db_label_db, "unlisted class", Decimal("1"), None, Decimal("3")),
        ("unknown label", "unknown class", Decimal("1"), Decimal("2"), Decimal("3")),
    ]
    schema = ("db_label string, management string, stock_apt decimal(18,4), "
              "stock_opt decimal(18,4), stock_total decimal(18,4)")
    return spark.createDataFrame(rows, schema)


def test_select_stock_measure_intended_rule_follows_the_label(spark):
    got = [r.amount for r in select_stock_measure(_measures(spark), DEFAULT_CONFIG).collect()]
    assert got == [Decimal("3"), Decimal("2"), Decimal("0"), Decimal("0")]


def test_select_stock_measure_literal_rule_follows_the_management_class(spark):
    got = [r.amount for r in select_stock_measure(_measures(spark), AS_WRITTEN_CONFIG).collect()]
    assert got == [Decimal("1"), Decimal("1"), Decimal("0"), Decimal("0")]


def test_rows_are_dealt_out_before_their_copies_are_counted(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a"), (2, "a")], "k int, v string")
    found = count_copies(df, "copies")
    assert {tuple(r) for r in found.collect()} == {(1, None, 2), (1, "a", 1), (2, "a", 1)}
    below = found._jdf.queryExecution().sparkPlan().toString().split("Aggregate")[-1]
    assert "REBALANCE_PARTITIONS_BY_COL" in below
