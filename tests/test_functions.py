import math
from statistics import NormalDist

from pyspark.sql import functions as F

from obsflow.functions.distributions import (chauvenet_limit, chauvenet_limit_col, normal_quantile_col,
                                             t_quantile, t_two_sided_p)
from obsflow.functions.scalar import (normal_tail, parse_compact_date, round_even, round_significant,
                                      snap_to_levels)


def one_col(spark, values, expr, dtype="double"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_round_even_on_binary_value(spark):
    assert one_col(spark, [1.015, 0.545], lambda c: round_even(c, 2)) == [1.01, 0.55]


def test_round_significant(spark):
    got = one_col(spark, [1234.5, 0.012345, 0.0, None, -98765.0], lambda c: round_significant(c, 3))
    assert got == [1230.0, 0.0123, 0.0, None, -98800.0]


def test_snap_to_levels_first_level_wins(spark):
    got = one_col(spark, [11.0, 11.5, 30.0, 150.0, 151.0, None], snap_to_levels)
    assert got == [1.0, 20.0, 20.0, 140.0, 151.0, None]


def test_parse_compact_date_rejects_non_dates(spark):
    got = one_col(spark, [19990131, 19990231, 0, -999, None], parse_compact_date, "long")
    assert [str(d) if d else None for d in got] == ["1999-01-31", None, None, None, None]


def test_normal_quantile_matches_standard_library(spark):
    ps = [1e-12, 1e-6, 0.001, 0.02425, 0.1, 0.3, 0.5, 0.7, 0.975, 0.999999]
    got = one_col(spark, ps, normal_quantile_col)
    for p, q in zip(ps, got):
        assert abs(q - NormalDist().inv_cdf(p)) < 1e-9 * max(1.0, abs(q))


def test_normal_tail_accuracy(spark):
    zs = [0.0, 0.5, 1.281552, 2.0, 3.5, 6.0]
    got = one_col(spark, zs, normal_tail)
    for z, t in zip(zs, got):
        assert abs(t - (1.0 - NormalDist().cdf(z))) < 1e-7


def test_chauvenet_limits():
    assert abs(chauvenet_limit(5, 1) - 1.281552) < 1e-6
    assert abs(chauvenet_limit(5, 2) - 1.644854) < 1e-6


def test_chauvenet_limit_column_agrees(spark):
    got = one_col(spark, [1, 2, 5, 1000, 10 ** 7], chauvenet_limit_col, "long")
    for n, v in zip([1, 2, 5, 1000, 10 ** 7], got):
        assert abs(v - chauvenet_limit(n)) < 1e-9


def test_student_t_table_values():
    assert abs(t_quantile(0.975, 3) - 3.182446) < 1e-6
    assert abs(t_quantile(0.975, 10) - 2.228139) < 1e-6
    assert abs(t_two_sided_p(2.228139, 10) - 0.05) < 1e-6
    assert math.isclose(t_two_sided_p(0.0, 7), 1.0)


def test_student_t_matches_closed_forms_and_the_normal_limit():
    assert math.isclose(t_two_sided_p(1e6, 1), 2 / math.pi * math.atan(1e-6), rel_tol=1e-12)
    assert math.isclose(t_two_sided_p(2.0, 2), 1 - 2 / math.sqrt(6), rel_tol=1e-12)
    assert math.isclose(t_two_sided_p(1.96, 1e10), math.erfc(1.96 / math.sqrt(2)), rel_tol=1e-8)
    assert 0 < t_two_sided_p(37.0, 1e10) < 1e-290
    assert math.isclose(t_quantile(0.025, 1), -12.706204736432095, rel_tol=1e-9)
