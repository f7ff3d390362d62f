"""Normal and Student t distribution helpers for aggregated rows.

Spark has no inverse normal CDF or t distribution, and SciPy is not assumed.  The
normal quantile is a native Column expression, so group-wise limits stay in the
JVM.  The Student t helpers are plain Python for the few aggregated rows of a fit
(one per feature), never per data row.
"""

from __future__ import annotations

import math
from functools import lru_cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

_STD_NORMAL = NormalDist()


def chauvenet_limit(n: int, tails: int = 1) -> float | None:
    """Largest |z| Chauvenet's criterion keeps among n rows.

    One tail keeps 1 - Phi(|z|) >= 1/(2n); two tails keep 2(1 - Phi(|z|)) >= 1/(2n).
    """
    if n is None or n <= 0:
        return None
    p = 1.0 / (2.0 * n * tails)
    if p >= 1.0:
        return 0.0
    if p >= 0.5:
        # Only |z| = 0 can satisfy a tail probability of at least one half.
        return 0.0 if p == 0.5 else -1.0
    return -_STD_NORMAL.inv_cdf(p)


@lru_cache(maxsize=1024)
def _area_beyond(t: float, df: float) -> float:
    """Area under Student's curve from ``t`` >= 0 on, divided by the curve's height at ``t``.

    With u = t + s the curve falls from 1 as (1 + (2ts + s^2) / (df + t^2)) ^ (-(df + 1) / 2).  The
    substitution s = scale * exp(pi/2 * sinh(y)) makes the integrand vanish double-exponentially at
    both ends, so an even sum over y converges to full precision.
    """
    spread = df + t * t
    scale = spread / ((df + 1.0) * max(t, 1.0))
    step, total = 1.0 / 32.0, 0.0
    for k in range(-144, 145):
        y = k * step
        s = scale * math.exp(0.5 * math.pi * math.sinh(y))
        fall = math.exp(-0.5 * (df + 1.0) * math.log1p(s * (2.0 * t + s) / spread))
        total += fall * s * math.cosh(y)
    return 0.5 * math.pi * step * total


def t_two_sided_p(t: float, df: float) -> float | None:
    """Two-sided p-value of a Student t statistic.

    The share of the area beyond |t|; as both areas come from one integral, no gamma functions of
    large arguments cancel and the value stays exact for any number of rows.
    """
    if t is None or df is None or df <= 0 or math.isnan(t):
        return None
    t = abs(t)
    if math.isinf(t * t):
        return 0.0
    height = math.exp(-0.5 * (df + 1.0) * math.log1p(t * t / df))
    return height * _area_beyond(t, df) / _area_beyond(0.0, df)


def t_quantile(q: float, df: float) -> float | None:
    """Quantile of Student t with ``df`` degrees of freedom, by bisection on the p-value."""
    if df is None or df <= 0 or not (0.0 < q < 1.0):
        return None
    if q < 0.5:
        return -t_quantile(1.0 - q, df)
    beyond = 2.0 * (1.0 - q)
    low, high = 0.0, 1.0
    while t_two_sided_p(high, df) > beyond:
        low, high = high, 2.0 * high
    while high - low > 1e-15 * high:
        middle = 0.5 * (low + high)
        if middle in (low, high):
            break
        low, high = (middle, high) if t_two_sided_p(middle, df) > beyond else (low, middle)
    return 0.5 * (low + high) if q > 0.5 else 0.0


# Coefficients of Wichura's algorithm AS241 (PPND16), Applied Statistics 37 (1988),
# for the standard normal quantile to about 1e-16, in the order of the paper.
_AS241_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
            1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
            3.3430575583588128105e4, 2.5090809287301226727e3]
_AS241_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
            2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
            5.2264952788528545610e3]
_AS241_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
            3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
            2.27238449892691845833e-2, 7.74545014278341407640e-4]
_AS241_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
            1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
            1.05075007164441684324e-9]
_AS241_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
            2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
            2.71155556874348757815e-5, 2.01033439929228813265e-7]
_AS241_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
            7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
            2.04426310338993978564e-15]


def _poly(coefs: list[float], x: Column) -> Column:
    out = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        out = out * x + F.lit(c)
    return out


def normal_quantile_col(p: Column) -> Column:
    """Standard normal quantile Phi^-1(p) for 0 < p < 1 as a native expression (AS241)."""
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(_AS241_A, r_central) / _poly(_AS241_B, r_central)
    r = F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))
    near = _poly(_AS241_C, r - F.lit(1.6)) / _poly(_AS241_D, r - F.lit(1.6))
    far = _poly(_AS241_E, r - F.lit(5.0)) / _poly(_AS241_F, r - F.lit(5.0))
    tail = F.when(r <= F.lit(5.0), near).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    return (F.when((p <= 0) | (p >= 1), F.lit(None).cast("double"))
            .when(F.abs(q) <= F.lit(0.425), central).otherwise(tail))


def chauvenet_limit_col(n: Column, tails: int = 1) -> Column:
    """Chauvenet's |z| limit for a column of row counts, as a native expression.

    Matches :func:`chauvenet_limit`: 0 when 1/(2n) is one half, none kept above it.
    """
    p = F.lit(1.0) / (F.lit(2.0 * tails) * n.cast("double"))
    return (F.when(n.isNull() | (n <= 0), F.lit(None).cast("double"))
            .when(p > F.lit(0.5), F.lit(-1.0))
            .when(p == F.lit(0.5), F.lit(0.0))
            .otherwise(-normal_quantile_col(p)))
