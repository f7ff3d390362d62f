"""From the matched table to cleaned feature sets, and the outlier reports.

The matched table is trimmed to a date, calendar parts and the modelling
variables; feature sets are cut from it and screened column by column with
Chauvenet's criterion.  Intermediate tables are written once per session to the
shared scratch folder, so the many jobs that start from a feature set share one
materialisation and a short lineage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.functions.distributions import chauvenet_limit
from obsflow.functions.scalar import (abs_zscore, calendar_parts, cyclical_encode, normal_tail,
                                      parse_compact_date, parse_iso_date, snap_to_levels)
from obsflow.operators.clean import (chauvenet_each, chauvenet_grouped, chauvenet_sets,
                                     coerce_numeric, keep_first)
from obsflow.operators.stats import histogram
from obsflow.plans.matching import MATCH_PRODUCTION_SQL, match_production
from obsflow.presets import (CHAUVENET_ORDER, CHL_FLOOR, DEPTH_LEVELS, FEATURE_SETS, MAIN_STATION,
                             SEQUENCE_CHAUVENET_ORDER, SEQUENCE_CHL_SCREEN, SEQUENCE_FEATURE_SETS,
                             TRIM_ALIASES, TRIMMED_COLUMNS)
from obsflow.session import input_version, memo, new_run_dir, staged
from obsflow.sources import tables
from obsflow.sources.files import read_csv, write_csv, write_stage

log = logging.getLogger(__name__)

TRIMMED_VARIABLES = [c for c in TRIMMED_COLUMNS if c not in ("yymmdd", "day_of_year", "year", "month", "day")]


def trim(matched: DataFrame, units: dict[str, str] | None = None) -> DataFrame:
    """The trimmed table: row_id, a date, its calendar parts and the modelling variables.

    ``ton``, ``top`` and ``bac`` are copies of ``tn``, ``tdp`` and ``bact``.  With
    ``units`` each variable carries its unit in the column metadata.
    """
    date = parse_compact_date("yymmdd_in")
    parts = calendar_parts(date)
    source = {c: TRIM_ALIASES.get(c, c) for c in TRIMMED_VARIABLES}
    units = units or {}
    cols = [F.col("row_id"), date.alias("yymmdd"), parts["day_of_year"].alias("day_of_year")]
    for c in TRIMMED_VARIABLES:
        col = F.col(source[c]).cast("double")
        cols.append(col.alias(c, metadata={"unit": units[c]}) if c in units else col.alias(c))
    cols += [parts["year"].alias("year"), parts["month"].alias("month"), parts["day"].alias("day")]
    return matched.select(*cols)


def unit_map(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Variable name to unit, from the small fixed units table."""
    return {r["name"]: r["unit"] for r in tables.variable_units(spark, data_dir).collect()}


def trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trimmed table, materialised once per session, with units in the metadata."""
    units = unit_map(spark, data_dir)
    df = staged(spark, f"trimmed|{data_dir}", lambda: trim(match_production(spark, data_dir)))
    return df.select(*[F.col(c).alias(c, metadata={"unit": units[c]}) if c in units else F.col(c)
                       for c in df.columns])


def trim_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trimmed table; also writes it as headered CSV (with row_id) for other tools."""
    df = trimmed(spark, data_dir)
    path = write_csv(df, new_run_dir(spark, "trimmed-csv"))
    log.info("trimmed table written as CSV to %s", path)
    return df


def _set_sets(base: DataFrame, columns: dict[str, list[str]], order: dict[str, list[str]],
              extra_keep: dict[str, object] | None = None):
    extra_keep = extra_keep or {}
    sets = {}
    for name, cols in columns.items():
        cond = F.lit(True)
        for c in cols:
            cond = cond & F.col(c).isNotNull()
        if name in extra_keep:
            cond = cond & extra_keep[name]
        sets[name] = (cond, order[name])
    return chauvenet_sets(base, sets)


def _clean(spark: SparkSession, data_dir: str, variant: str):
    """Screened feature sets of one cleaning variant and their row counts per step, written once per session."""
    key = ("clean", variant, data_dir, input_version(spark, data_dir))
    hit = memo(spark).get(key)
    if hit is not None:
        return {s: spark.read.parquet(p) for s, p in hit[0].items()}, spark.read.parquet(hit[1])
    base = trimmed(spark, data_dir)
    if variant == "rnn":
        sin_doy, cos_doy = cyclical_encode("day_of_year")
        base = base.withColumns({"sin_doy": sin_doy, "cos_doy": cos_doy})
        columns, order = SEQUENCE_FEATURE_SETS, SEQUENCE_CHAUVENET_ORDER
        extra = {s: F.col("chl") > F.lit(CHL_FLOOR) for s in SEQUENCE_CHL_SCREEN}
    else:
        columns, order, extra = FEATURE_SETS, CHAUVENET_ORDER, {}
    keep, counts, total = _set_sets(base, columns, order, extra)
    paths = {}
    for s, cond in keep.items():
        cols = list(dict.fromkeys(["row_id", *columns[s]]))
        df = base.where(cond).select(*cols)
        paths[s] = new_run_dir(spark, f"set-{variant}-{s}")
        df.write.mode("overwrite").parquet(paths[s])
    steps = [(s, k, name, rows) for s, n in counts.items()
             for k, (name, rows) in enumerate(zip(["trimmed", "complete", *order[s]], [total, *n]))]
    counted = write_stage(spark.createDataFrame(steps, "feature_set string, step int, step_name string, rows long"),
                          new_run_dir(spark, f"set-{variant}-row-counts"))
    memo(spark)[key] = (paths, counted)
    return {s: spark.read.parquet(p) for s, p in paths.items()}, spark.read.parquet(counted)


def feature_sets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Cleaned sets A to D, each with row_id and its own columns."""
    return _clean(spark, data_dir, "main")[0]


def feature_set(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return feature_sets(spark, data_dir)[name]


def _membership(sets: dict[str, DataFrame]) -> DataFrame:
    out = None
    for s, df in sets.items():
        part = df.select(F.lit(s).alias("feature_set"), "row_id")
        out = part if out is None else out.unionByName(part)
    return out


def clean_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature_set, row_id) of every row surviving its set's cleaning."""
    return _membership(feature_sets(spark, data_dir))


def clean_feature_sets_rnn(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequence pipeline's cleaning: cyclical day features, chl screen, its own order."""
    return _membership(_clean(spark, data_dir, "rnn")[0])


def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows after each cleaning step of each set: trimmed, complete, then one per screened column."""
    return _clean(spark, data_dir, "main")[1]


def _production_pp(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.production(spark, data_dir).select("row_id", "station", "pp")


def chauvenet_pp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production rows whose pp passes one-tailed Chauvenet over the whole table, with z."""
    return screened_pp(_production_pp(spark, data_dir)).select("row_id", "pp", "z")


def screened_pp(p: DataFrame) -> DataFrame:
    """The rows whose pp passes one-tailed Chauvenet over all of them, with z."""
    s = p.agg(F.count(F.lit(1)).alias("n"), F.avg("pp").alias("mean"),
              F.stddev_pop("pp").alias("sd")).first()
    limit = chauvenet_limit(s["n"])
    present = p.where(F.col("pp").isNotNull())
    if s["mean"] is None:
        return present.withColumn("z", F.lit(None).cast("double"))
    z = abs_zscore("pp", F.lit(s["mean"]), F.lit(s["sd"]))
    out = present.withColumn("z", z)
    if s["sd"] and s["sd"] > 0:
        out = out.where(F.abs(F.col("pp") - F.lit(s["mean"])) <= F.lit(limit * s["sd"]))
    return out


def chauvenet_two_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows passing the two-tailed Chauvenet criterion on pp within their station."""
    p = _production_pp(spark, data_dir)
    kept = chauvenet_grouped(p, "pp", by=["station"], tails=2)
    return kept.select("row_id", "station", abs_zscore("pp", F.col("_mean"), F.col("_sd")).alias("z"))


def chauvenet_each_variable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trimmed variable screened on its own present values."""
    t = trimmed(spark, data_dir)
    return chauvenet_each(t, TRIMMED_VARIABLES, keep=["row_id", "yymmdd", "depth"]).select(
        "variable", "row_id", "yymmdd", "depth", "value")


def pp_outlier_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per production row: z, normal tail probability, Chauvenet limit and the outlier flag."""
    p = _production_pp(spark, data_dir)
    s = p.agg(F.count(F.lit(1)).alias("n"), F.avg("pp").alias("mean"),
              F.stddev_pop("pp").alias("sd")).first()
    ok = s["mean"] is not None and s["sd"] is not None and s["sd"] > 0
    z = abs_zscore("pp", F.lit(s["mean"]), F.lit(s["sd"])) if ok else F.lit(None).cast("double")
    out = p.select("row_id", z.alias("z"))
    tail = normal_tail(F.col("z"))
    limit = F.when(F.col("z").isNotNull(), F.lit(1.0 / (2.0 * s["n"])) if s["n"] else F.lit(None))
    return out.select("row_id", "z", tail.alias("tail"), limit.cast("double").alias("limit"),
                      (tail < limit).alias("outlier"))


TRIMMED_TEXT_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())] + [T.StructField(c, T.StringType()) for c in TRIMMED_COLUMNS])


def trimmed_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trimmed table as CSV and read it back with dates as text, as a reader would."""
    path = write_csv(trimmed(spark, data_dir), new_run_dir(spark, "trimmed-roundtrip"))
    back = read_csv(spark, path, TRIMMED_TEXT_SCHEMA)
    typed = coerce_numeric(back, exclude=["row_id", "yymmdd"]).withColumn("yymmdd", parse_iso_date("yymmdd"))
    return typed.select("row_id", "yymmdd", "depth", "pp", "year", "month", "day")


def snapped_production(spark: SparkSession, data_dir: str) -> DataFrame:
    p = tables.production(spark, data_dir)
    return p.withColumn("level", snap_to_levels(F.col("depth")))


def snap_depth_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depths snapped to nominal levels; the first row (by row_id) per station, date and level."""
    p = snapped_production(spark, data_dir).select("row_id", "station", "yymmdd_in", "level", "pp")
    return keep_first(p, ["station", "yymmdd_in", "level"], order_by="row_id")


def profile_grid(spark: SparkSession, data_dir: str, station: int = MAIN_STATION) -> DataFrame:
    """Date by level grid of pp at one station; 0 where a level has no sample or no pp."""
    snapped = snap_depth_levels(spark, data_dir).where(F.col("station") == F.lit(station))
    dated = snapped.withColumn("sample_date", parse_compact_date("yymmdd_in")).where(
        F.col("sample_date").isNotNull())
    cells = [F.coalesce(F.max(F.when(F.col("level") == F.lit(lv), F.col("pp"))), F.lit(0.0))
             .alias(f"l{int(lv)}") for lv in DEPTH_LEVELS]
    return dated.groupBy("sample_date").agg(*cells)


def tables_equal(a: DataFrame, b: DataFrame) -> bool:
    """Same schema and the same multiset of rows, order ignored."""
    if [(f.name, f.dataType) for f in a.schema.fields] != [(f.name, f.dataType) for f in b.schema.fields]:
        return False
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def table_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each ordered pair of cleaned feature-set tables holds the same rows."""
    sets = feature_sets(spark, data_dir)
    rows = [(a, b, tables_equal(sets[a], sets[b])) for a in sets for b in sets]
    return spark.createDataFrame(rows, "set_a string, set_b string, equal boolean")


def pp_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of production pp from its minimum to its maximum."""
    return histogram(_production_pp(spark, data_dir), "pp", bins).select("bin", "lo", "hi", "rows")


# DuckDB statement of the pp histogram: fifty equal bins, the maximum in the last.
PP_HISTOGRAM_SQL = """
with v as (select pp from production where pp is not null and not isnan(pp) and pp <> -999),
     e as (select min(pp) as lo, max(pp) as hi from v),
     c as (select least(cast(floor((pp - lo) / ((hi - lo) / 50)) as integer) + 1, 50) as bin, count(*) as n
           from v, e group by 1)
select g.bin, lo + (g.bin - 1) * (hi - lo) / 50 as lo,
       case when g.bin = 50 then hi else lo + g.bin * (hi - lo) / 50 end as hi, coalesce(n, 0) as rows
from range(1, 51) as g(bin) cross join e left join c on c.bin = g.bin
"""

SNAP_DEPTH_LEVELS_SQL = """
with p as (select row_id, station, nullif(yymmdd_in, -999) as yymmdd_in, pp as raw_pp,
                  case when depth = -999 or isnan(depth) then null else depth end as d from production),
     s as (select *, case when abs(d - 1) <= 10 then 1.0 when abs(d - 20) <= 10 then 20.0
                          when abs(d - 40) <= 10 then 40.0 when abs(d - 60) <= 10 then 60.0
                          when abs(d - 80) <= 10 then 80.0 when abs(d - 100) <= 10 then 100.0
                          when abs(d - 120) <= 10 then 120.0 when abs(d - 140) <= 10 then 140.0
                          else d end as level from p)
select row_id, station, yymmdd_in, level,
       case when raw_pp = -999 or isnan(raw_pp) then null else raw_pp end as pp
from s qualify row_number() over (partition by station, yymmdd_in, level order by row_id) = 1
"""


def _trim_matched_sql() -> str:
    return f"""
with m as ({MATCH_PRODUCTION_SQL}),
     p as (select row_id, cast(try_strptime(cast(yymmdd_in as varchar), '%Y%m%d') as date) as d,
                  case when depth = -999 or isnan(depth) then null else depth end as depth,
                  case when pp = -999 or isnan(pp) then null else pp end as pp from production)
select p.row_id, p.d as yymmdd, cast(dayofyear(p.d) as integer) as day_of_year, p.depth, m.chl, m.temp, m.sal,
       m.o2, m.no3, m.po4, m.poc, m.pon, m.pop, m.toc, m.tn as ton, m.tdp as top, m.bact as bac, p.pp,
       cast(year(p.d) as integer) as year, cast(month(p.d) as integer) as month, cast(day(p.d) as integer) as day
from p join m on m.row_id = p.row_id"""


# DuckDB statement of the trimmed table: the matched columns with calendar parts and aliases.
TRIM_MATCHED_SQL = _trim_matched_sql()
