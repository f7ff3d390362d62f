import math

from pyspark.sql import functions as F

from obsflow.functions.scalar import round_significant
from obsflow.operators.stats import kernel_density


def test_tiny_values_keep_their_digits(spark):
    values = [1.23456e-307, -9.876e-300, 4.5678e-250, 0.012345, 1234.5]
    got = [r.y for r in spark.createDataFrame([(v,) for v in values], "x double").coalesce(1)
           .select(round_significant("x").alias("y")).collect()]
    assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(got, [1.23e-307, -9.88e-300, 4.57e-250, 0.0123, 1230]))


def test_density_of_a_constant_group_is_null(spark):
    rows = spark.createDataFrame([("a", 2.0)] * 5 + [("b", float(i)) for i in range(9)], "g string, x double")
    got = kernel_density(rows, "x", by=["g"]).groupBy("g").agg(F.count("density").alias("n")).collect()
    assert {r.g: r.n > 0 for r in got} == {"a": False, "b": True}
