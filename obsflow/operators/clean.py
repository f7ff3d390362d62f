"""Missing values, type coercion, feature sets and outlier rejection.

Chauvenet's criterion keeps a row when 1 - Phi(|z|) >= 1/(2n) (one tail) with z the
distance from the mean in population standard deviations.  That is the same as
|z| <= -Phi^-1(1/(2n)), so each pass needs one aggregate (count, mean, SD) and one
inverse-CDF evaluation on the driver instead of a CDF per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.functions.distributions import chauvenet_limit, chauvenet_limit_col
from obsflow.functions.scalar import clean_number
from obsflow.presets import MISSING_SENTINEL

_NUMERIC = (T.DoubleType, T.FloatType)
_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType)


def sentinel_to_null(df: DataFrame, cols: Iterable[str] | None = None,
                     sentinel: float | None = MISSING_SENTINEL) -> DataFrame:
    """Turn NaN and the sentinel into NULL in numeric columns (all numeric ones by default)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols = [c for c in (cols if cols is not None else fields) if c in fields]
    repl = {}
    for c in cols:
        dt = fields[c]
        if isinstance(dt, _NUMERIC):
            repl[c] = clean_number(c, sentinel)
        elif isinstance(dt, _INTEGRAL) and sentinel is not None:
            repl[c] = F.when(F.col(c) != F.lit(int(sentinel)), F.col(c))
    return df.withColumns(repl) if repl else df


def coerce_numeric(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Cast every other column to double; unparseable text and NaN become NULL."""
    repl = {}
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = c.try_cast("double")
        elif not isinstance(f.dataType, T.DoubleType):
            c = c.cast("double")
        repl[f.name] = F.when(~F.isnan(c), c)
    return df.withColumns(repl)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with no NULL in ``subset`` (all columns by default)."""
    return df.na.drop("any", subset=list(subset) if subset is not None else None)


def feature_set(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """Project a feature set (plus identifying columns) and keep its complete rows."""
    cols = list(dict.fromkeys([*keep, *columns]))
    return df.select(*cols).na.drop("any", subset=list(columns))


def _stats_row(df: DataFrame, col: str, n_rows: Column | None = None):
    x = F.col(col)
    return df.agg(
        (n_rows if n_rows is not None else F.count(F.lit(1))).alias("n"),
        F.avg(x).alias("mean"),
        F.stddev_pop(x).alias("sd"),
    ).first()


def chauvenet_predicate(col: str, mean: float | None, sd: float | None, limit: float | None) -> Column:
    """Row-wise test of a Chauvenet pass with known statistics; missing values fail."""
    x = F.col(col)
    if mean is None or limit is None:
        return F.lit(False)
    if sd is None or sd == 0.0:
        return x.isNotNull()
    return x.isNotNull() & (F.abs(x - F.lit(mean)) <= F.lit(limit * sd))


def chauvenet(df: DataFrame, col: str, tails: int = 1) -> DataFrame:
    """One Chauvenet pass on ``col``: n counts all rows, missing ones too; missing rows drop."""
    s = _stats_row(df, col)
    return df.where(chauvenet_predicate(col, s["mean"], s["sd"], chauvenet_limit(s["n"], tails)))


def chauvenet_sequential(df: DataFrame, cols: Sequence[str], tails: int = 1,
                         on_step=None) -> tuple[DataFrame, list[int]]:
    """Chauvenet column after column, statistics recomputed on each pass's survivors.

    ``df`` should be persisted.  Each pass is one aggregate job on ``df`` filtered by
    the conjunction of earlier passes' literal predicates, so the plan never grows a
    chain of self-joins.  Returns the survivors and the row count after each pass.
    """
    keep = F.lit(True)
    counts = []
    n_before = None
    for col in cols:
        current = df.where(keep)
        s = _stats_row(current, col)
        if n_before is not None:
            counts.append(s["n"])
        n_before = s["n"]
        keep = keep & chauvenet_predicate(col, s["mean"], s["sd"], chauvenet_limit(s["n"], tails))
        if on_step is not None:
            on_step(col, s)
    out = df.where(keep)
    if cols:
        counts.append(out.count())
    return out, counts


def chauvenet_grouped(df: DataFrame, col: str, by: Sequence[str], tails: int = 1, salts: int = 32) -> DataFrame:
    """Chauvenet within groups; n is the group's row count, missing values included.

    Group statistics are one aggregate (a row per group).  They are repeated ``salts`` times for the
    join back, which spreads the rows of a large group over as many tasks.
    """
    x = F.col(col)
    stats = (df.groupBy(*by)
             .agg(F.count(F.lit(1)).alias("_n"), F.avg(x).alias("_mean"), F.stddev_pop(x).alias("_sd"))
             .withColumn("_limit", chauvenet_limit_col(F.col("_n"), tails))
             .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(salts)).cast("int"))
    joined = salted.join(stats, on=[*by, "_salt"], how="inner").drop("_salt")
    keep = x.isNotNull() & (
        (F.col("_sd") == 0) | (F.abs(x - F.col("_mean")) <= F.col("_limit") * F.col("_sd")))
    return joined.where(keep)


def chauvenet_each(df: DataFrame, cols: Sequence[str], keep: Sequence[str], tails: int = 1) -> DataFrame:
    """Screen each variable independently over its present values.

    One aggregate takes the statistics of all variables; their limits are literals of the scan that
    unpivots the passing values, so no row is shuffled.  Output: keep columns, variable, value.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"_n{i}"), F.avg(x).alias(f"_m{i}"), F.stddev_pop(x).alias(f"_s{i}")]
    s = df.agg(*aggs).first()
    passing = [F.when(chauvenet_predicate(c, s[f"_m{i}"], s[f"_s{i}"], chauvenet_limit(s[f"_n{i}"], tails)),
                      F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("value")))
               for i, c in enumerate(cols)]
    return df.select(*keep, F.inline(F.array_compact(F.array(*passing))))


def keep_first(df: DataFrame, keys: Sequence[str], order_by: str = "row_id") -> DataFrame:
    """One row per key (NULL keys group together): the row with the smallest ``order_by``.

    Uses a grouped ``min_by`` rather than a window so that map-side partial
    aggregation splits hot keys across tasks.
    """
    others = [c for c in df.columns if c not in keys]
    best = F.min_by(F.struct(*[F.col(c) for c in others]), F.col(order_by)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*").select(*df.columns)


def chauvenet_sets(df: DataFrame, sets: dict[str, tuple[Column, Sequence[str]]],
                   tails: int = 1) -> tuple[dict[str, Column], dict[str, list[int]], int]:
    """Sequential Chauvenet for several row subsets of one table at once.

    ``sets`` maps a name to (initial keep condition, columns to screen in order).
    Pass k of every set is computed by the same aggregate job, so screening four
    feature sets of up to 14 columns costs 15 scans of ``df`` rather than 40, and
    each scan is a single filtered aggregate with map-side combining.  Statistics
    of each pass use the rows surviving that set's earlier passes.

    Returns the final keep condition per set (literal predicates only, so the plan
    never grows joins), the row count after the initial condition and after each
    pass per set, and the row count of ``df``.
    """
    keep = {s: cond for s, (cond, _) in sets.items()}
    counts: dict[str, list[int]] = {s: [] for s in sets}
    steps = max((len(cols) for _, cols in sets.values()), default=0)
    total = None
    for k in range(steps + 1):
        live = [s for s, (_, cols) in sets.items() if k <= len(cols)]
        screen = [s for s in live if k < len(sets[s][1])]
        aggs = [F.count(F.lit(1)).alias("_all")]
        for i, s in enumerate(live):
            aggs.append(F.count_if(keep[s]).alias(f"_n{i}"))
        for i, s in enumerate(screen):
            x = F.when(keep[s], F.col(sets[s][1][k]))
            aggs += [F.avg(x).alias(f"_m{i}"), F.stddev_pop(x).alias(f"_sd{i}")]
        row = df.agg(*aggs).first()
        total = row["_all"]
        for i, s in enumerate(live):
            counts[s].append(row[f"_n{i}"])
        for i, s in enumerate(screen):
            n = counts[s][-1]
            pred = chauvenet_predicate(sets[s][1][k], row[f"_m{i}"], row[f"_sd{i}"],
                                       chauvenet_limit(n, tails))
            keep[s] = keep[s] & pred
    return keep, counts, total
