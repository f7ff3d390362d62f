"""Chauvenet screens of production and trimmed rows against direct pandas computations."""

import math
import os

import pandas as pd
import pytest

from obsflow.plans import cleaning


def _expected(d):
    pp = pd.read_parquet(f"{d}/production.parquet", columns=["row_id", "pp"])
    v = pp["pp"].where(~pp["pp"].isna() & (pp["pp"] != -999))
    present = v.dropna()
    n = len(pp)
    mean = present.mean()
    sd = math.sqrt(((present - mean) ** 2).mean())
    limit = 1 / (2 * n)
    out = {}
    for rid, x in zip(pp["row_id"], v):
        if pd.isna(x) or sd == 0:
            out[rid] = None
            continue
        z = abs(x - mean) / sd
        out[rid] = (x, z, 0.5 * math.erfc(z / math.sqrt(2)), limit)
    return out, sd


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_outlier_probabilities_and_kept_rows(spark, scale):
    from conftest import data_dir
    d = data_dir(scale)
    if not os.path.isdir(d):
        pytest.skip(f"no {scale} tables")
    want, sd = _expected(d)
    probs = {r["row_id"]: r for r in cleaning.pp_outlier_probabilities(spark, d).collect()}
    assert set(probs) == set(want)
    for rid, w in want.items():
        r = probs[rid]
        if w is None:
            assert r["z"] is None and r["tail"] is None and r["outlier"] is None
            continue
        _, z, tail, limit = w
        assert math.isclose(r["z"], z, rel_tol=1e-9, abs_tol=1e-12)
        assert abs(r["tail"] - tail) <= 1e-7
        assert math.isclose(r["limit"], limit, rel_tol=1e-12)
        if abs(tail - limit) >= 1e-7:
            assert r["outlier"] == (tail < limit)
    kept = {r["row_id"]: r for r in cleaning.chauvenet_pp(spark, d).collect()}
    for rid, w in want.items():
        if w is None:
            assert rid not in kept
            continue
        x, z, tail, limit = w
        if abs(tail - limit) >= 1e-7:
            assert (rid in kept) == (tail >= limit)
        if rid in kept:
            assert kept[rid]["pp"] == x and math.isclose(kept[rid]["z"], z, rel_tol=1e-9, abs_tol=1e-12)


def _keep(values, n, tails):
    """Boolean keep mask of Chauvenet's criterion over present ``values`` with row count ``n``."""
    mean = values.mean()
    sd = math.sqrt(((values - mean) ** 2).mean())
    if sd == 0:
        return values == values, (values - mean).abs() * 0.0
    z = (values - mean).abs() / sd
    tail = z.map(lambda t: tails * 0.5 * math.erfc(t / math.sqrt(2)))
    return tail >= 1 / (2 * n), z


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_two_tailed_per_station(spark, scale):
    from conftest import data_dir
    d = data_dir(scale)
    p = pd.read_parquet(f"{d}/production.parquet", columns=["row_id", "station", "pp"])
    p["pp"] = p["pp"].where(~p["pp"].isna() & (p["pp"] != -999))
    want = {}
    for _, g in p.groupby("station"):
        present = g.dropna(subset=["pp"])
        if present.empty:
            continue
        keep, z = _keep(present["pp"], len(g), tails=2)
        for rid, k, zz in zip(present["row_id"], keep, z):
            if k:
                want[rid] = zz
    got = {r["row_id"]: r["z"] for r in cleaning.chauvenet_two_tail(spark, d).collect()}
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-12) for k in want)


def test_each_variable(spark, sf01):
    trimmed = cleaning.trimmed(spark, sf01).toPandas()
    got = {}
    for r in cleaning.chauvenet_each_variable(spark, sf01).collect():
        got.setdefault(r["variable"], set()).add(r["row_id"])
    variables = ["depth", "chl", "temp", "sal", "o2", "no3", "po4", "poc", "pon", "pop", "toc", "ton", "top",
                 "bac", "pp"]
    for v in variables:
        present = trimmed.dropna(subset=[v])
        keep, _ = _keep(present[v].astype(float), len(present), tails=1)
        assert got.get(v, set()) == set(present.loc[keep, "row_id"]), v
