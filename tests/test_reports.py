"""Reports on the hand-worked mart of 5 to 7 January."""

import pytest

from defecta.plans import mart, prices, reports
from fixtures import LATIN, d, golden_tables

START, END = d("2024-01-05"), d("2024-01-08")


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


@pytest.fixture(scope="module")
def golden(tables):
    return mart.shortage_mart(tables, START, END, LATIN)


def rows(df, *columns):
    return {(r["ddate"].day, *(r[c] for c in columns)) for r in df.collect()}


def test_concern_rollup_counts_each_product_once_a_level(golden):
    found = reports.concern_rollup(golden)
    got = rows(found, *[c for c in found.columns if c != "ddate"])
    acme, borea = ("North", "Acme"), ("South", "Borea")
    days = {5: {acme: (1, 1), borea: (1, 1)}, 6: {acme: (1, 0), borea: (1, 1)}, 7: {acme: (2, 1)}}
    want = set()
    for day, concerns in days.items():
        for (main, name), counts in concerns.items():
            want |= {(day, "concern", main, name, *counts), (day, "main", main, None, *counts)}
        want.add((day, "total", None, None, *map(sum, zip(*concerns.values()))))
    assert got == want


def test_newly_short_items_had_enough_the_day_before(golden):
    assert rows(reports.newly_short_items(golden), "group_code", "management", "item_code") == {(6, 2, "CENTRAL", "B")}


def test_transfers_need_a_region_that_is_covered_in_full(tables):
    found = reports.transfer_candidates(reports.span_stock_vs_buffer(tables, START, END, LATIN))
    assert rows(found, "group_code", "item_code", "short_management", "short_amount", "short_buffer", "other_amount",
                "other_buffer") == {(7, 3, "C", "REGIONAL", 0, 15, 8, 6)}  # a buffer of unknown kind reads as regional


def test_stock_value_leaves_unpriced_stock_apart(tables):
    found = reports.stock_value_at_cost(tables, START, END, LATIN)
    assert rows(found, "region", "stock_sum", "value_net", "unpriced_stock") == {
        (5, "CENTRAL", 60, 100, 50), (5, "REGIONAL", -1, 20, -3), (6, "CENTRAL", 40, 440, 0),
        (7, "CENTRAL", 12, 132, 0), (7, "REGIONAL", 8, None, 8)}


def test_price_coverage_rises_with_an_items_first_price(tables):
    found = prices.price_coverage_by_concern(tables, START, END, LATIN)
    assert rows(found, "concern_id", "items", "priced_items", "coverage") == {
        (5, 10, 2, 1, 0.5), (6, 10, 2, 1, 0.5), (7, 10, 2, 1, 0.5), (5, 20, 1, 0, 0), (6, 20, 1, 1, 1), (7, 20, 1, 1, 1)}
