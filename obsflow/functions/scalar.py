"""Scalar Column functions.

All of these are built from native Spark expressions so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsflow.presets import DEPTH_LEVEL_TOLERANCE, DEPTH_LEVELS, MISSING_SENTINEL


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_number(c, sentinel: float | None = MISSING_SENTINEL) -> Column:
    """A number with every missing spelling (NULL, NaN, the sentinel) turned into NULL."""
    c = _col(c)
    out = F.when(~F.isnan(c), c)
    if sentinel is not None:
        out = F.when(out != F.lit(sentinel), out)
    return out


def is_present(c, sentinel: float | None = MISSING_SENTINEL) -> Column:
    """True when the value is neither NULL, NaN nor the sentinel."""
    return clean_number(c, sentinel).isNotNull()


def parse_compact_date(c) -> Column:
    """An eight-digit yyyymmdd number as a date; NULL when it is not a calendar date."""
    c = _col(c)
    return F.try_to_date(c.cast("long").cast("string"), "yyyyMMdd")


def parse_iso_date(c) -> Column:
    """ISO yyyy-MM-dd text as a date; NULL when unparseable."""
    return F.try_to_date(_col(c))


def calendar_parts(c, prefix: str = "") -> dict[str, Column]:
    """Year, month, day and day of year of a date, as integer columns."""
    c = _col(c)
    return {
        f"{prefix}year": F.year(c),
        f"{prefix}month": F.month(c),
        f"{prefix}day": F.dayofmonth(c),
        f"{prefix}day_of_year": F.dayofyear(c),
    }


def cyclical_encode(c, period: float = 365.0) -> tuple[Column, Column]:
    """Sine and cosine of 2*pi*c/period (the period stays fixed in leap years)."""
    angle = F.lit(2.0) * F.pi() * _col(c) / F.lit(period)
    return F.sin(angle), F.cos(angle)


def abs_zscore(c, mean, sd) -> Column:
    """|c - mean| / sd, NULL when sd is zero."""
    return F.try_divide(F.abs(_col(c) - _col(mean)), _col(sd))


def normal_tail(z) -> Column:
    """Upper tail 1 - Phi(z) of the standard normal for z >= 0.

    Abramowitz and Stegun 26.2.17 (absolute error below 7.5e-8), so it needs only
    native expressions.  Used for reporting tail probabilities row by row.
    """
    z = _col(z)
    # Coefficients of A&S 26.2.17.
    p = 0.2316419
    b1, b2, b3, b4, b5 = 0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(p) * z)
    poly = t * (F.lit(b1) + t * (F.lit(b2) + t * (F.lit(b3) + t * (F.lit(b4) + t * F.lit(b5)))))
    density = F.exp(-z * z / F.lit(2.0)) / F.lit(math.sqrt(2.0 * math.pi))
    return density * poly


def residual(actual, prediction) -> Column:
    """Actual minus predicted."""
    return _col(actual) - _col(prediction)


def round_even(c, digits: int) -> Column:
    """Round half to even on the binary value scaled by 10**digits (as NumPy does)."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def round_significant(c, digits: int = 3) -> Column:
    """Round to ``digits`` significant digits, half to even.

    1234.5 -> 1230 and 0.012345 -> 0.0123 for three digits; zero and NULL are kept.
    The value is scaled by a power of ten that is exact in binary, so the tie rule
    applies to the decimal digits shown.
    """
    x = _col(c).cast("double")
    # Below 1e-250 the power of ten that scales a value would overflow, so those are lifted first.
    tiny = F.abs(x) < F.lit(1e-250)
    lift = F.when(tiny, F.lit(1e200)).otherwise(F.lit(1.0))
    x = x * lift
    k = F.floor(F.log10(F.abs(x))) - F.lit(digits - 1)
    up = F.pow(F.lit(10.0), k)
    down = F.pow(F.lit(10.0), -k)
    rounded = F.when(k >= 0, F.rint(x / up) * up).otherwise(F.rint(x * down) / down)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x == 0, F.lit(0.0)).otherwise(rounded / lift)


def snap_to_levels(c, levels=DEPTH_LEVELS, tolerance: float = DEPTH_LEVEL_TOLERANCE) -> Column:
    """The first level (in the given order) within ``tolerance`` of c, else c itself."""
    c = _col(c)
    out = None
    for level in levels:
        cond = F.abs(c - F.lit(level)) <= F.lit(tolerance)
        out = F.when(cond, F.lit(level)) if out is None else out.when(cond, F.lit(level))
    return out.otherwise(c)


def unit_label(name, unit) -> Column:
    """'name (unit)' when a unit is known, else the name alone."""
    name, unit = _col(name), _col(unit)
    return F.when(unit.isNull(), name).otherwise(F.concat(name, F.lit(" ("), unit, F.lit(")")))
