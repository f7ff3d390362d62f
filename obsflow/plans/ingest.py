"""Jobs over the delivered tables on their own: parsing, typing and inventories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.functions.scalar import parse_compact_date, unit_label
from obsflow.operators.clean import sentinel_to_null
from obsflow.operators.stats import column_stats, null_counts
from obsflow.presets import (BOTTLE_VARIABLES, LABELLED_VARIABLES, PIGMENT_FIELDS, PIGMENT_LONG_FIELDS,
                             PIGMENT_PREAMBLE_LINES)
from obsflow.session import new_run_dir, staged
from obsflow.sources import tables
from obsflow.sources.files import read_stage, write_stage
from obsflow.sources.pigments import PIGMENT_SCHEMA, line_kinds, parse_lines


def pigments(spark: SparkSession, data_dir: str, with_pos: bool = False) -> DataFrame:
    """Typed pigment rows parsed from the raw pigment text."""
    return parse_lines(tables.pigment_lines(spark, data_dir), PIGMENT_SCHEMA, with_pos=with_pos)


def ingest_pigment_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pigment files into the typed pigment table and stage it as parquet.

    Also writes how many lines of each file were kept, remark-only and blank (:func:`pigment_line_kinds`).
    """
    lines = tables.pigment_lines(spark, data_dir)
    typed = parse_lines(lines, PIGMENT_SCHEMA, with_pos=True)
    path = write_stage(typed, new_run_dir(spark, "pigments"))
    pigment_line_kinds(spark, data_dir)
    return read_stage(spark, path)


def pigment_line_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines, remark-only lines and blank lines of each pigment file (written once per session)."""
    return staged(spark, f"pigment-lines|{data_dir}", lambda: line_kinds(tables.pigment_lines(spark, data_dir)))


def first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` data lines of each pigment file, for inspection (a per-file top-n)."""
    typed = parse_lines(tables.pigment_lines(spark, data_dir), PIGMENT_SCHEMA, with_pos=False)
    # Spark keeps only each task's first n lines of a file before it shuffles.
    rank = F.row_number().over(Window.partitionBy("file").orderBy("line_no"))
    return typed.withColumn("_rank", rank).where(F.col("_rank") <= n).withColumn("pos", F.col("_rank").cast("long") - 1).select("file", "pos", "id", "yyyymmdd", "depth", "chl")


def production_clean_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production rows with missing spellings as NULL and both incubation dates parsed."""
    p = tables.production(spark, data_dir)
    return p.select("row_id", "sample_date", parse_compact_date("yymmdd_out").alias("end_date"),
                    "depth", "prod_temp", "salt", "pp", "hhmm_in", "qf")


def production_distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sampling dates per station with sample and distinct-depth counts."""
    p = tables.production(spark, data_dir)
    return p.groupBy("station", "yymmdd_in").agg(
        F.count(F.lit(1)).alias("samples"), F.count_distinct("depth").alias("depths"))


def bottle_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, NaN and -999 counts per bottle column, in table order."""
    return null_counts(tables.read_table(spark, data_dir, "bottle"))


def bottle_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, population SD, min and max of each bottle variable, with its unit."""
    b = sentinel_to_null(tables.read_table(spark, data_dir, "bottle").select(*BOTTLE_VARIABLES))
    stats = column_stats(b, BOTTLE_VARIABLES)
    units = tables.variable_units(spark, data_dir).select(F.col("name").alias("variable"), "unit")
    return (stats.join(units, "variable", "left")
            .select("variable", unit_label(F.col("variable"), F.col("unit")).alias("label"),
                    "n", "mean", "sd", "min", "max"))


def variable_unit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Axis label of each trimmed variable: its name and unit."""
    names = spark.createDataFrame([(i, n) for i, n in enumerate(LABELLED_VARIABLES)], "ord int, name string")
    units = tables.variable_units(spark, data_dir).select("name", "unit")
    return (names.join(units, "name", "left").orderBy("ord")
            .select("name", unit_label(F.col("name"), F.col("unit")).alias("label")))


def latest_bottle_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per bottle sample id: the latest-loaded version.

    Grouped max_by with map-side combining, so an id with many versions is reduced
    before the shuffle.
    """
    b = tables.read_table(spark, data_dir, "bottle").select("id", "row_id", "loaded_at")
    best = F.max_by(F.struct("row_id", "loaded_at"), F.struct("loaded_at", "row_id"))
    return (b.groupBy("id").agg(best.alias("_b"), F.count(F.lit(1)).alias("versions"))
            .select("id", "_b.row_id", "_b.loaded_at", "versions"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded more than 365 days after sampling, per table and sampling year.

    A sampling day starts at midnight in the session's time zone.
    """
    def per_year(df: DataFrame, date_col: str, source: str) -> DataFrame:
        d = parse_compact_date(date_col)
        late = F.col("loaded_at") > (F.to_timestamp(F.col("_d")) + F.expr("INTERVAL 365 DAYS"))
        return (df.select(d.alias("_d"), "loaded_at").where(F.col("_d").isNotNull())
                .groupBy(F.year("_d").alias("year"))
                .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late"))
                .select(F.lit(source).alias("source"), "year", "rows", "late"))

    prod = tables.read_table(spark, data_dir, "production")
    bot = tables.read_table(spark, data_dir, "bottle")
    return per_year(prod, "yymmdd_in", "production").unionByName(per_year(bot, "yyyymmdd", "bottle"))


def areal_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production integrated over depth (mg C per m2 and day) for each station and incubation date.

    Samples at one depth are averaged, and the area is that under the straight lines between the
    depths.  Dates with fewer than two depths have no area and are left out.
    """
    return depth_integral(tables.production(spark, data_dir))


def depth_integral(production: DataFrame) -> DataFrame:
    """:func:`areal_production` of the given production rows (station, sample_date, depth and pp)."""
    p = production.where("pp is not null and depth is not null and sample_date is not null")
    levels = p.groupBy("station", "sample_date", "depth").agg(F.avg("pp").alias("pp"))
    day = Window.partitionBy("station", "sample_date").orderBy("depth")
    slab = (F.col("depth") - F.lag("depth").over(day)) * (F.col("pp") + F.lag("pp").over(day)) / 2
    return (levels.withColumn("slab", slab).groupBy("station", "sample_date")
            .agg(F.count(F.lit(1)).alias("levels"), F.min("depth").alias("top"), F.max("depth").alias("bottom"),
                 F.sum("slab").alias("areal_pp"))
            .where(F.col("levels") >= 2))


# DuckDB statement of the depth integral: trapezoids between neighbouring depths of a date.
AREAL_PRODUCTION_SQL = """
with p as (select station, cast(try_strptime(cast(yymmdd_in as varchar), '%Y%m%d') as date) as sample_date, depth,
                  avg(pp) as pp
           from production where pp <> -999 and not isnan(pp) and depth <> -999 and not isnan(depth) group by all),
     s as (select *, lead(depth) over w - depth as thickness, (pp + lead(pp) over w) / 2 as mean_pp
           from p where sample_date is not null window w as (partition by station, sample_date order by depth))
select station, sample_date, count(*) as levels, min(depth) as top, max(depth) as bottom,
       sum(thickness * mean_pp) as areal_pp
from s group by 1, 2 having count(*) >= 2
"""


def _null_counts_sql() -> str:
    parts = []
    for i, (c, kind) in enumerate([("row_id", "long"), ("id", "long"), ("station", "long"), ("yyyymmdd", "long"),
                                   ("decy", "double"), ("time", "long"), ("latn", "double"), ("lonw", "double"),
                                   ("qf", "double"), ("depth", "double")]
                                  + [(v, "double") for v in BOTTLE_VARIABLES] + [("loaded_at", "ts")]):
        nans = f"count(*) filter (where isnan({c}))" if kind == "double" else "0"
        sent = "0" if kind == "ts" else f"count(*) filter (where {c} = -999)"
        parts.append(f"select {i} as ord, '{c}' as column_name, count(*) as rows, "
                     f"count(*) filter (where {c} is null) as nulls, {nans} as nans, {sent} as sentinels "
                     f"from bottle")
    body = "\nunion all ".join(parts)
    return ("select column_name, rows, nulls, nans, sentinels, nulls + nans + sentinels as missing "
            f"from ({body}) order by ord")


# DuckDB statement of the bottle missing-value inventory, one branch per column.
BOTTLE_NULL_COUNTS_SQL = _null_counts_sql()

PRODUCTION_DISTINCT_DATES_SQL = """
select station, case when yymmdd_in = -999 then null else yymmdd_in end as yymmdd_in,
       count(*) as samples,
       count(distinct case when depth = -999 or isnan(depth) then null else depth end) as depths
from production group by 1, 2
"""

LATEST_BOTTLE_RECORDS_SQL = """
select id, arg_max(row_id, (loaded_at, row_id)) as row_id, max(loaded_at) as loaded_at, count(*) as versions
from bottle group by id
"""

LATE_ARRIVALS_SQL = """
with p as (select try_strptime(cast(yymmdd_in as varchar), '%Y%m%d') as d, loaded_at from production),
     b as (select try_strptime(cast(yyyymmdd as varchar), '%Y%m%d') as d, loaded_at from bottle)
select 'production' as source, year(d) as year, count(*) as rows,
       count(*) filter (where loaded_at > d + interval 365 day) as late from p where d is not null group by 2
union all
select 'bottle', year(d), count(*), count(*) filter (where loaded_at > d + interval 365 day)
from b where d is not null group by 2
"""

PRODUCTION_CLEAN_TYPES_SQL = """
select row_id,
       cast(try_strptime(cast(nullif(yymmdd_in, -999) as varchar), '%Y%m%d') as date) as sample_date,
       cast(try_strptime(cast(nullif(yymmdd_out, -999) as varchar), '%Y%m%d') as date) as end_date,
       case when depth = -999 or isnan(depth) then null else depth end as depth,
       case when prod_temp = -999 or isnan(prod_temp) then null else prod_temp end as prod_temp,
       case when salt = -999 or isnan(salt) then null else salt end as salt,
       case when pp = -999 or isnan(pp) then null else pp end as pp,
       nullif(hhmm_in, -999) as hhmm_in,
       case when qf = -999 or isnan(qf) then null else qf end as qf
from production
"""


def _pigment_field_sql(index: int, name: str) -> str:
    raw = f"tok[{index + 1}]"
    if name in PIGMENT_LONG_FIELDS:
        return f"case when try_cast({raw} as bigint) <> -999 then try_cast({raw} as bigint) end as {name}"
    v = f"try_cast({raw} as double)"
    return f"case when not isnan({v}) and {v} <> -999 then {v} end as {name}"


def _pigment_rows_sql() -> str:
    fields = ",\n       ".join(_pigment_field_sql(i, f) for i, f in enumerate(PIGMENT_FIELDS))
    return f"""
with t as (select file, line_no, regexp_extract_all(split_part(line, '/', 1), '[^ \\t]+') as tok
           from pigment_lines where line_no > {PIGMENT_PREAMBLE_LINES}),
     k as (select * from t where len(tok) > 0)
select file, line_no, cast(regexp_extract(file, 'station_([0-9]+)', 1) as bigint) as station,
       row_number() over (partition by file order by line_no) - 1 as pos,
       {fields}
from k"""


# DuckDB statement of the pigment parse: strip remarks, split on blanks and tabs, type by position.
INGEST_PIGMENT_TEXT_SQL = _pigment_rows_sql()

# DuckDB statement of the per-file top five kept lines.
FIRST_ROWS_SQL = f"""
select file, pos, id, yyyymmdd, depth, chl from ({INGEST_PIGMENT_TEXT_SQL}) where pos < 5
"""


def _column_stats_sql() -> str:
    parts = []
    for v in BOTTLE_VARIABLES:
        x = f"case when {v} = -999 or isnan({v}) then null else {v} end"
        parts.append(f"select '{v}' as variable, count({x}) as n, avg({x}) as mean, stddev_pop({x}) as sd, "
                     f"min({x}) as min, max({x}) as max from bottle")
    body = "\nunion all ".join(parts)
    return f"""
select s.variable, case when u.unit is null then s.variable else s.variable || ' (' || u.unit || ')' end as label,
       s.n, s.mean, s.sd, s.min, s.max
from ({body}) s left join variable_units u on u.name = s.variable"""


# DuckDB statement of the bottle column statistics, one branch per variable.
BOTTLE_COLUMN_STATS_SQL = _column_stats_sql()
