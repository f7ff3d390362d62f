"""Position, window, decomposition, regression and binning jobs against direct pandas computations.

The cleaned set rows come from the library's own cleaning; everything downstream is
recomputed here row by row in pandas and numpy and compared with the Spark jobs.
"""

import math

import numpy as np
import pandas as pd
import pytest

from obsflow.plans import cleaning, statistics
from obsflow.presets import PAIRWISE_VARIABLES, UNIVARIATE_FEATURES


@pytest.fixture(scope="module")
def tables(spark, sf01):
    trimmed = cleaning.trimmed(spark, sf01).toPandas()
    members = cleaning.clean_feature_sets(spark, sf01).toPandas()
    station = pd.read_parquet(f"{sf01}/production.parquet", columns=["row_id", "station"])

    def rows(name):
        ids = members.loc[members["feature_set"] == name, "row_id"]
        return trimmed[trimmed["row_id"].isin(ids)].merge(station, on="row_id")

    c = rows("C").sort_values(["yymmdd", "depth", "row_id"]).reset_index(drop=True)
    c["pos"] = np.arange(len(c))
    c["station_pos"] = c.groupby("station").cumcount()
    angle = 2 * math.pi * c["day_of_year"] / 365.0
    c["sin_doy"], c["cos_doy"] = np.sin(angle), np.cos(angle)
    return {"A": rows("A"), "C": c}


def _t_two_sided(t, dof, steps=20000):
    """Two-sided Student t tail by Simpson integration of the density from 0 to |t|."""
    logc = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - 0.5 * math.log(dof * math.pi)
    x = np.linspace(0.0, abs(t), steps + 1)
    f = np.exp(logc - (dof + 1) / 2 * np.log1p(x * x / dof))
    h = abs(t) / steps
    area = h / 3 * (f[0] + f[-1] + 4 * f[1:-1:2].sum() + 2 * f[2:-1:2].sum())
    return max(0.0, 1.0 - 2.0 * area)


def test_univariate_regressions(spark, sf01, tables):
    a = tables["A"]
    got = {r["feature"]: r for r in statistics.univariate_regressions(spark, sf01).collect()}
    assert set(got) == set(UNIVARIATE_FEATURES)
    y = a["pp"].to_numpy(dtype=float)
    for f in UNIVARIATE_FEATURES:
        x = a[f].to_numpy(dtype=float)
        n = len(x)
        sxx = ((x - x.mean()) ** 2).sum()
        syy = ((y - y.mean()) ** 2).sum()
        sxy = ((x - x.mean()) * (y - y.mean())).sum()
        r = got[f]
        assert r["n"] == n
        if n < 3 or sxx == 0:
            assert r["slope"] is None
            continue
        slope = sxy / sxx
        corr = sxy / math.sqrt(sxx * syy)
        stderr = math.sqrt((1 - corr * corr) * syy / sxx / (n - 2))
        assert math.isclose(r["slope"], slope, rel_tol=1e-7, abs_tol=1e-12)
        assert math.isclose(r["intercept"], y.mean() - slope * x.mean(), rel_tol=1e-7, abs_tol=1e-9)
        assert math.isclose(r["r"], corr, rel_tol=1e-7, abs_tol=1e-12)
        assert math.isclose(r["r2"], corr * corr, rel_tol=1e-7, abs_tol=1e-12)
        assert math.isclose(r["stderr"], stderr, rel_tol=1e-7, abs_tol=1e-12)
        assert abs(r["p_value"] - _t_two_sided(slope / stderr, n - 2)) < 1e-7


def test_pairwise_bins(spark, sf01, tables):
    c = tables["C"]
    bins = {}
    for v in PAIRWISE_VARIABLES:
        x = c[v].to_numpy(dtype=float)
        lo, hi = x.min(), x.max()
        b = np.ones(len(x), dtype=int) if hi == lo else np.minimum(np.floor(10 * (x - lo) / (hi - lo)) + 1, 10)
        bins[v] = b.astype(int)
    want = {}
    for i, va in enumerate(PAIRWISE_VARIABLES):
        for vb in PAIRWISE_VARIABLES[i + 1:]:
            for ba, bb in zip(bins[va], bins[vb]):
                key = (va, vb, int(ba), int(bb))
                want[key] = want.get(key, 0) + 1
    got = {(r["var_a"], r["var_b"], r["bin_a"], r["bin_b"]): r["rows"]
           for r in statistics.pairwise_bins(spark, sf01).collect()}
    assert got == want


def test_correlations(spark, sf01, tables):
    a = tables["A"]
    cols = ["depth", "chl", "temp", "sal", "o2", "no3", "po4", "poc", "pon", "pop", "toc", "ton", "top", "bac"]
    got = {(r["var_a"], r["var_b"]): r["corr"] for r in statistics.correlation_matrix(spark, sf01).collect()}
    assert len(got) == len(cols) ** 2
    for va in cols:
        for vb in cols:
            x, y = a[va].to_numpy(dtype=float), a[vb].to_numpy(dtype=float)
            if x.std() == 0 or y.std() == 0:
                assert got[(va, vb)] is None
                continue
            r = float(np.corrcoef(x, y)[0, 1])
            frac = r * 100 - math.floor(r * 100)
            if abs(frac - 0.5) > 1e-6:
                assert got[(va, vb)] == pytest.approx(float(np.rint(r * 100) / 100), abs=1e-12), (va, vb)
            assert got[(va, vb)] == got[(vb, va)]


def test_slope_intervals_and_band(spark, sf01, tables):
    a = tables["A"]
    fits = {r["feature"]: r for r in statistics.univariate_regressions(spark, sf01).collect()}
    intervals = {r["feature"]: r for r in statistics.slope_intervals(spark, sf01).collect()}
    band = statistics.regression_band(spark, sf01).toPandas()
    for f, fit in fits.items():
        iv = intervals[f]
        if fit["slope"] is None:
            assert iv["lower"] is None and iv["upper"] is None
            assert (band["feature"] == f).sum() == 0
            continue
        assert abs(_t_two_sided(iv["t"], fit["n"] - 2) - 0.05) < 1e-7
        assert iv["lower"] == pytest.approx(fit["slope"] - iv["t"] * fit["stderr"], rel=1e-12, abs=1e-15)
        assert iv["upper"] == pytest.approx(fit["slope"] + iv["t"] * fit["stderr"], rel=1e-12, abs=1e-15)
        b = band[band["feature"] == f].sort_values("i")
        lo, hi = float(a[f].min()), float(a[f].max())
        x = lo + np.arange(500) * (hi - lo) / 499
        assert list(b["i"]) == list(range(500))
        assert np.allclose(b["x"], x, rtol=1e-12, atol=1e-12)
        assert np.allclose(b["fit"], fit["intercept"] + fit["slope"] * x, rtol=1e-9, atol=1e-9)
        assert np.allclose(b["low"], fit["intercept"] + iv["lower"] * x, rtol=1e-9, atol=1e-9)
        assert np.allclose(b["high"], fit["intercept"] + iv["upper"] * x, rtol=1e-9, atol=1e-9)
