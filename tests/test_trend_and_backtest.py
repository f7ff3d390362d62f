"""Trends, year-by-year scores, revisions and estimates against direct computations."""

import datetime

import numpy as np
import pandas as pd
from obsflow.plans import cleaning, ingest, statistics
from obsflow.plans.revisions import changed_values


def test_trend_equals_least_squares_with_month_levels(spark, sf01):
    kept = cleaning.chauvenet_pp(spark, sf01).select("row_id")
    rows = ingest.tables.production(spark, sf01).join(kept, "row_id")
    areal = ingest.depth_integral(rows).toPandas()
    got = statistics.production_trend(spark, sf01).toPandas().set_index("station")
    checked = 0
    for station, g in areal.groupby("station"):
        when = pd.to_datetime(g["sample_date"])
        months = pd.get_dummies(when.dt.month).to_numpy(dtype=float)
        df = len(g) - months.shape[1] - 1
        if df < 1:
            assert station not in got.index
            continue
        t = ((when - pd.Timestamp("2005-06-01")).dt.days / 365.25).to_numpy()
        x, y = np.column_stack([months, t]), g["areal_pp"].to_numpy()
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        error = np.sqrt(((y - x @ beta) ** 2).sum() / df * np.linalg.inv(x.T @ x)[-1, -1])
        r = got.loc[station]
        assert r["dates"] == len(g) and np.allclose([r["slope"], r["stderr"]], [beta[-1], error], rtol=1e-7)
        assert r["lower"] < r["slope"] < r["upper"] and np.isclose(r["lower"] + r["upper"], 2 * r["slope"])
        checked += 1
    assert checked == len(got) > 0


def test_trend_interval_uses_students_t(spark):
    # Two Januaries and a third one: df = 3 - 1 - 1 = 1, where the 97.5 % quantile is 12.7062.
    rows = [(1, datetime.date(y, 1, 1), v) for y, v in ((2001, 1.0), (2002, 3.0), (2003, 2.0))]
    rows += [(2, datetime.date(2001, 1, 1), 1.0), (2, datetime.date(2001, 2, 1), 1.0)]
    (r,) = statistics.seasonal_trend(spark.createDataFrame(rows, "s long, d date, v double"), "s", "d", "v").collect()
    assert r.s == 1 and r.dates == 3 and np.isclose((r.upper - r.slope) / r.stderr, 12.7062, atol=1e-4)


def test_changes_lead_from_the_first_version_to_the_last(spark):
    day = datetime.datetime(2000, 1, 1)
    nan = float("nan")
    rows = [(1, 7, day, 1.0, 5), (2, 7, day, 1.0, 5), (9, 7, day + datetime.timedelta(1), -999.0, 6), (3, 7, day + datetime.timedelta(2), nan, -999),
            (4, 8, day, 1.0, 1)]
    got = changed_values(spark.createDataFrame(rows, "row_id long, id long, loaded_at timestamp, a double, b long"), ["a", "b"])
    assert {tuple(r) for r in got.collect()} == {(9, 7, "a", 1.0, None), (9, 7, "b", 5.0, 6.0), (3, 7, "b", 6.0, None)}
