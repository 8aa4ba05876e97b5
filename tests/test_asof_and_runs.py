"""As-of join and runs of days, against brute-force versions on generated rows."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from defecta.operators.intervals import day_runs
from defecta.operators.joins import asof_join

BASE = dt.date(2025, 1, 1)

LEFT = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("k", T.StringType()),
                     T.StructField("day", T.DateType())])
RIGHT = T.StructType([T.StructField("k", T.StringType()), T.StructField("day", T.DateType()),
                      T.StructField("tb", T.IntegerType()), T.StructField("v", T.IntegerType())])

keys = st.sampled_from(["a", "b", "c", None])
days = st.one_of(st.none(), st.integers(0, 12).map(lambda i: BASE + dt.timedelta(days=i)))


def brute_asof(left, right):
    out = {}
    for i, k, day in left:
        best = None
        for rk, rday, tb, v in right:
            if k is None or day is None or rk is None or rday is None or rk != k or rday > day:
                continue
            rank = (rday, tb is not None, tb if tb is not None else 0)
            if best is None or rank > best[0]:
                best = (rank, v, rday)
        out[i] = (best[1], best[2]) if best else (None, None)
    return out


@settings(max_examples=12, deadline=None)
@given(left=st.lists(st.tuples(keys, days), max_size=25),
       right=st.lists(st.tuples(keys, days, st.one_of(st.none(), st.integers(0, 3)),
                                st.one_of(st.none(), st.integers(0, 99))), max_size=25))
def test_asof_matches_brute_force(spark, left, right):
    left_rows = [(i, k, day) for i, (k, day) in enumerate(left)]
    ldf = spark.createDataFrame(left_rows, LEFT)
    rdf = spark.createDataFrame(right, RIGHT)
    got = asof_join(ldf, rdf, ["k"], "day", ["v"], tiebreak=["tb"], right_on_alias="matched_day").collect()
    assert len(got) == len(left_rows)
    want = brute_asof(left_rows, right)
    ties = {}
    for rk, rday, tb, v in right:
        ties.setdefault((rk, rday, tb), set()).add(v)
    for r in got:
        value, matched = want[r.id]
        assert r.matched_day == matched
        if matched is not None:
            assert r.matched_day <= r.day
            best_tb = max(((tb is not None, tb or 0) for rk, rday, tb, v in right if rk == r.k and rday == matched))
            tb_value = best_tb[1] if best_tb[0] else None
            assert r.v in ties[(r.k, matched, tb_value)]


def test_asof_never_uses_a_future_row_and_keeps_old_ones(spark):
    ldf = spark.createDataFrame([(1, "a", BASE + dt.timedelta(days=100)), (2, "a", BASE - dt.timedelta(days=1))], LEFT)
    rdf = spark.createDataFrame([("a", BASE, 0, 7), ("a", BASE + dt.timedelta(days=200), 0, 9)], RIGHT)
    got = {r.id: r.v for r in asof_join(ldf, rdf, ["k"], "day", ["v"]).collect()}
    assert got == {1: 7, 2: None}


def test_asof_newer_null_payload_wins_over_older_value(spark):
    ldf = spark.createDataFrame([(1, "a", BASE + dt.timedelta(days=5))], LEFT)
    rdf = spark.createDataFrame([("a", BASE, 0, 7), ("a", BASE + dt.timedelta(days=3), 0, None)], RIGHT)
    got = asof_join(ldf, rdf, ["k"], "day", ["v"], right_on_alias="m").collect()
    assert (got[0].v, got[0].m) == (None, BASE + dt.timedelta(days=3))


def test_asof_repeated_left_keys_keep_their_rows(spark):
    rows = [(i, "hot", BASE + dt.timedelta(days=i % 3)) for i in range(300)]
    ldf = spark.createDataFrame(rows, LEFT)
    rdf = spark.createDataFrame([("hot", BASE, 0, 1), ("hot", BASE + dt.timedelta(days=2), 0, 2)], RIGHT)
    got = asof_join(ldf, rdf, ["k"], "day", ["v"]).groupBy("v").count().collect()
    assert {r.v: r["count"] for r in got} == {1: 200, 2: 100}


RUNS = T.StructType([T.StructField("k", T.StringType()), T.StructField("day", T.DateType())])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(keys, st.integers(0, 20)), max_size=40))
def test_day_runs_match_brute_force(spark, rows):
    df = spark.createDataFrame([(k, BASE + dt.timedelta(days=i)) for k, i in rows], RUNS)
    got = sorted((r.k or "", r.start_date, r.end_date) for r in day_runs(df, ["k"], "day").collect())
    want = []
    for k in {k for k, _ in rows}:
        present = sorted({i for kk, i in rows if kk == k})
        start = prev = None
        for i in present:
            if start is None:
                start = prev = i
            elif i == prev + 1:
                prev = i
            else:
                want.append((k or "", BASE + dt.timedelta(days=start), BASE + dt.timedelta(days=prev)))
                start = prev = i
        if start is not None:
            want.append((k or "", BASE + dt.timedelta(days=start), BASE + dt.timedelta(days=prev)))
    assert got == sorted(want)


def test_order_history_keeps_rows_and_sorts_each_key(spark):
    from defecta.operators.ordering import order_history

    rows = [(f"k{i % 3}", BASE + dt.timedelta(days=(7 * i) % 11), 0, i) for i in range(30)]
    out = order_history(spark.createDataFrame(rows, RIGHT), ["k"], "day")
    parts = out.rdd.glom().collect()
    assert sum(len(p) for p in parts) == 30
    for part in parts:
        keyed = [(r.k, r.day) for r in part]
        assert keyed == sorted(keyed)
