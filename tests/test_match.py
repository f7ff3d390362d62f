import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from obsflow.operators.match import band_counts, nearest_valid_join
from obsflow.plans import matching

CANDIDATES = [(1, 20200114, 10.0, 20.0, 36.1), (2, 20200115, 30.0, 19.0, 36.2), (3, 20200116, 21.0, -999.0, 36.3),
              (4, 20200117, 20.0, 18.0, 36.4), (5, 20200201, 5.0, 22.0, 36.5)]
ANCHORS = [(10, 20200115, 20.0), (11, 20200115, 900.0), (12, 20200131, 5.0), (13, 20200601, 5.0)]


def _date(v):
    return dt.datetime.strptime(str(v), "%Y%m%d").date()


def frames(spark, as_int=False):
    conv = (lambda v: v) if as_int else _date
    dtype = "long" if as_int else "date"
    c = spark.createDataFrame([(r, conv(d), dep, t, s) for r, d, dep, t, s in CANDIDATES],
                              f"row_id long, obs_date {dtype}, depth double, temp double, sal double")
    a = spark.createDataFrame([(r, conv(d), dep) for r, d, dep in ANCHORS],
                              f"row_id long, obs_date {dtype}, depth double")
    return a, c


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 5), st.one_of(st.none(), st.floats(-5, 5))),
                min_size=1, max_size=25),
       st.lists(st.tuples(st.integers(0, 6), st.integers(0, 5)), min_size=1, max_size=10))
def test_nearest_valid_equals_brute_force(spark, cands, anchors):
    base = dt.date(2020, 2, 27)
    c_rows = [(i, base + dt.timedelta(days=d), float(dep), v) for i, (d, dep, v) in enumerate(cands)]
    a_rows = [(100 + i, base + dt.timedelta(days=d), float(dep)) for i, (d, dep) in enumerate(anchors)]
    c = spark.createDataFrame(c_rows, "row_id long, obs_date date, depth double, v double")
    a = spark.createDataFrame(a_rows, "row_id long, obs_date date, depth double")
    got = {r["row_id"]: r["v"] for r in nearest_valid_join(
        a, c, anchor_id="row_id", anchor_date="obs_date", anchor_depth="depth", cand_date="obs_date",
        cand_depth="depth", values=["v"]).collect()}
    for rid, d, dep in a_rows:
        valid = [(abs(dep - cd), cid, v) for cid, cdate, cd, v in c_rows
                 if v is not None and abs((cdate - d).days) <= 1]
        want = min(valid)[2] if valid else None
        assert got[rid] == want
    assert len(got) == len(a_rows)


def test_band_counts_count_repeats(spark):
    a = spark.createDataFrame([(1, dt.date(2020, 1, 31)), (2, None)], "row_id long, d date")
    c = spark.createDataFrame([(dt.date(2020, 2, 1), 1.0), (dt.date(2020, 2, 1), None), (dt.date(2020, 2, 2), 1.0)],
                              "d date, t double")
    got = {r["row_id"]: (r["pairs"], r["ok"]) for r in band_counts(
        a, c, anchor_id="row_id", anchor_date="d", cand_date="d", measures={"ok": F.col("t").isNotNull()}).collect()}
    assert got == {1: (2, 1), 2: (0, 0)}


def test_large_tables_are_matched_in_more_partitions(spark, sf001, monkeypatch):
    data_dir = sf001
    assert matching.match_partitions(spark, data_dir) is None
    want = sorted(matching.match_production_same_month(spark, data_dir).collect(), key=lambda r: r.row_id)
    monkeypatch.setattr(matching, "ROWS_PER_TASK", 200)
    partitions = matching.match_partitions(spark, data_dir)
    assert partitions > 8
    spread = matching.match_production_same_month(spark, data_dir)
    assert f", {partitions}), REPARTITION_BY_NUM" in spread._jdf.queryExecution().toString()
    assert sorted(spread.collect(), key=lambda r: r.row_id) == want
