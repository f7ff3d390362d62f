import math

import numpy as np
from pyspark.sql import functions as F
from obsflow.operators.stats import (correlation_matrix, histogram, kernel_density, slope_interval,
                                     univariate_regression)


def test_univariate_fit_and_interval(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(range(1, 6), [2, 4, 5, 4, 5])], "x double, y double")
    fit = univariate_regression(df, ["x"], "y").first()
    assert math.isclose(fit.slope, 0.6) and math.isclose(fit.intercept, 2.2) and math.isclose(fit.r2, 0.6)
    assert abs(fit.stderr - 0.282843) < 1e-6 and abs(fit.p_value - 0.124027) < 1e-6
    ci = slope_interval(univariate_regression(df, ["x"], "y")).first()
    assert abs(ci.t - 3.182446) < 1e-6 and abs(ci.lower + 0.300132) < 1e-6 and abs(ci.upper - 1.500132) < 1e-6


def test_constant_feature_gives_null_fit(spark):
    df = spark.createDataFrame([(1.0, float(y)) for y in range(5)], "x double, y double")
    assert univariate_regression(df, ["x"], "y").first().slope is None


def test_histogram_puts_maximum_in_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 10]], "x double")
    rows = histogram(df, "x", 5).orderBy("bin").collect()
    assert [r.rows for r in rows] == [2, 2, 0, 0, 1] and rows[-1].hi == 10.0


def test_kernel_density_brute_force(spark):
    vals = [0.1, 0.4, 0.45, 1.3, 2.2, -0.7]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = kernel_density(df, "x", points=20).orderBy("i").collect()
    a = np.array(vals)
    h = a.std(ddof=1) * len(a) ** -0.2
    grid = np.linspace(a.min(), a.max(), 20)
    want = np.exp(-((grid[:, None] - a[None, :]) / h) ** 2 / 2).mean(axis=1) / (h * math.sqrt(2 * math.pi))
    assert np.allclose([r.density for r in got], want, rtol=1e-10)


def test_correlation_symmetric_and_null_for_constant(spark):
    df = spark.createDataFrame([(float(i), float(i * i), 1.0) for i in range(6)], "a double, b double, c double")
    got = {(r.var_a, r.var_b): r.corr for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == got[("b", "a")] and got[("a", "a")] == 1.0 and got[("a", "c")] is None
