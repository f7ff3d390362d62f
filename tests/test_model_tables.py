"""Holdouts, linear runs, residual summaries and the sequence cleaning against direct computations."""

import math

import numpy as np
import pandas as pd
import pytest

from obsflow.plans import cleaning
from obsflow.presets import CHL_FLOOR, SEQUENCE_CHAUVENET_ORDER, SEQUENCE_CHL_SCREEN, SEQUENCE_FEATURE_SETS

LINEAR = ["day_of_year", "depth", "temp", "sal", "o2", "no3", "po4", "poc", "pon", "bac"]


@pytest.fixture(scope="module")
def set_c(spark, sf01):
    trimmed = cleaning.trimmed(spark, sf01).toPandas()
    members = cleaning.clean_feature_sets(spark, sf01).toPandas()
    ids = members.loc[members["feature_set"] == "C", "row_id"]
    return trimmed[trimmed["row_id"].isin(ids)].set_index("row_id")


def test_sequence_cleaning(spark, sf01):
    trimmed = cleaning.trimmed(spark, sf01).toPandas()
    angle = 2 * math.pi * trimmed["day_of_year"] / 365.0
    trimmed["sin_doy"], trimmed["cos_doy"] = np.sin(angle), np.cos(angle)
    got = cleaning.clean_feature_sets_rnn(spark, sf01).toPandas()
    for name, cols in SEQUENCE_FEATURE_SETS.items():
        rows = trimmed.dropna(subset=cols)
        if name in SEQUENCE_CHL_SCREEN:
            rows = rows[rows["chl"] > CHL_FLOOR]
        for c in SEQUENCE_CHAUVENET_ORDER[name]:
            x = rows[c].astype(float)
            sd = math.sqrt(((x - x.mean()) ** 2).mean()) if len(x) else 0.0
            if sd > 0:
                tail = ((x - x.mean()).abs() / sd).map(lambda z: 0.5 * math.erfc(z / math.sqrt(2)))
                rows = rows[tail >= 1 / (2 * len(x))]
        assert set(got.loc[got["feature_set"] == name, "row_id"]) == set(rows["row_id"]), name


def test_profile_grid(spark, sf01):
    snapped = cleaning.snap_depth_levels(spark, sf01).toPandas()
    s = snapped[snapped["station"] == 0].copy()
    s["sample_date"] = pd.to_datetime(s["yymmdd_in"].astype("Int64").astype(str), format="%Y%m%d",
                                      errors="coerce").dt.date
    s = s.dropna(subset=["sample_date"])
    got = {r["sample_date"]: r for r in cleaning.profile_grid(spark, sf01).collect()}
    assert set(got) == set(s["sample_date"])
    for (day, level), g in s.groupby(["sample_date", "level"], dropna=False):
        name = f"l{int(level)}" if level == level and float(level).is_integer() else None
        if name in got[day].asDict():
            pp = g["pp"].iloc[0]
            assert got[day][name] == (0.0 if pd.isna(pp) else pp)


def test_table_equality(spark, sf01):
    sets = cleaning.feature_sets(spark, sf01)
    frames = {k: v.toPandas() for k, v in sets.items()}

    def same(a, b):
        if list(a.columns) != list(b.columns):
            return False
        key = list(a.columns)
        return a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))

    got = {(r["set_a"], r["set_b"]): r["equal"] for r in cleaning.table_equality(spark, sf01).collect()}
    assert got == {(a, b): same(frames[a], frames[b]) for a in frames for b in frames}


def test_unit_labels(spark, sf01):
    from obsflow.plans import ingest
    from obsflow.presets import LABELLED_VARIABLES
    units = pd.read_parquet(f"{sf01}/variable_units.parquet").set_index("name")["unit"]
    got = [(r["name"], r["label"]) for r in ingest.variable_unit_labels(spark, sf01).collect()]
    assert got == [(n, f"{n} ({units[n]})" if n in units.index else n) for n in LABELLED_VARIABLES]
