"""Feature-set cleaning against a direct pandas computation of sequential Chauvenet."""

import math

import pytest

from obsflow.plans import cleaning
from obsflow.presets import CHAUVENET_ORDER, FEATURE_SETS


def _screen(rows, cols):
    counts = []
    for c in cols:
        x = rows[c].astype(float)
        n = len(x)
        mean = x.mean()
        sd = math.sqrt(((x - mean) ** 2).mean()) if n else 0.0
        if n and sd > 0:
            tail = (x - mean).abs().div(sd).map(lambda z: 0.5 * math.erfc(z / math.sqrt(2)))
            rows = rows[tail >= 1 / (2 * n)]
        counts.append(len(rows))
    return rows, counts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sets_and_row_counts(spark, scale):
    from conftest import data_dir
    d = data_dir(scale)
    trimmed = cleaning.trimmed(spark, d).toPandas()
    members = cleaning.clean_feature_sets(spark, d).toPandas()
    steps = cleaning.cleaning_row_counts(spark, d).toPandas()
    for name, cols in FEATURE_SETS.items():
        complete = trimmed.dropna(subset=cols)
        kept, counts = _screen(complete, CHAUVENET_ORDER[name])
        got = set(members.loc[members["feature_set"] == name, "row_id"])
        assert got == set(kept["row_id"]), name
        s = steps[steps["feature_set"] == name].sort_values("step")
        assert list(s["step_name"]) == ["trimmed", "complete", *CHAUVENET_ORDER[name]]
        assert list(s["rows"]) == [len(trimmed), len(complete), *counts]
