"""Matching production incubations to pigment and bottle samples.

Each production row gets chlorophyll from the pigment files and twelve bottle
variables, each from the nearest valid sample in depth at the same station within
one day.  Both sources are reduced and matched independently, then joined to the
production rows on row_id, so every production row appears exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.scalar import parse_compact_date, snap_to_levels
from obsflow.operators.match import band_counts, match_reduced, nearest_valid_join, reduce_candidates
from obsflow.plans.ingest import INGEST_PIGMENT_TEXT_SQL, pigments
from obsflow.presets import (BOTTLE_MATCH_COLUMNS, DEPTH_LEVEL_TOLERANCE, DEPTH_LEVELS, MATCH_COLUMNS,
                             PIGMENT_MATCH_COLUMNS, PRODUCTION_COLUMNS)
from obsflow.session import staged
from obsflow.sources import tables

_PRODUCTION_OUT = PRODUCTION_COLUMNS
# Rows that one task of the match sorts: some 400 MB with all thirteen variables.
ROWS_PER_TASK = 200_000


def match_partitions(spark: SparkSession, data_dir: str) -> int | None:
    """Partitions that keep a matching task's rows bounded, or None where the session's number is enough."""
    production, *candidates = (tables.read_table(spark, data_dir, name).count()
                               for name in ("production", "bottle", "pigment_lines"))
    # Each production row looks for samples on three dates.
    wanted = -(-(3 * production + sum(candidates)) // ROWS_PER_TASK)
    return wanted if wanted > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def _date_key(df: DataFrame, date_col: str, raw_col: str, same_month: bool) -> DataFrame:
    """The band key: the calendar date, or the raw yyyymmdd integer when it is a valid date."""
    if same_month:
        return df.withColumn("_key", F.when(F.col(date_col).isNotNull(), F.col(raw_col).cast("long")))
    return df.withColumn("_key", F.col(date_col))


def reduce_sources(pigment_rows: DataFrame, bottle_rows: DataFrame, same_month: bool = False,
                   partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Pigment and bottle candidates reduced to one row per station, date key and depth.

    ``pigment_rows`` needs station, yyyymmdd, depth, chl, file and line_no;
    ``bottle_rows`` station, yyyymmdd, sample_date, depth, row_id and the bottle
    columns, all with missing values as NULL.
    """
    pig = pigment_rows.withColumn("sample_date", parse_compact_date("yyyymmdd"))
    pig = _date_key(pig, "sample_date", "yyyymmdd", same_month)
    bot = _date_key(bottle_rows, "sample_date", "yyyymmdd", same_month)
    common = dict(keys=["station"], date="_key", depth="depth", partitions=partitions)
    return (reduce_candidates(pig, values=PIGMENT_MATCH_COLUMNS, tie_break=["file", "line_no"], **common),
            reduce_candidates(bot, values=BOTTLE_MATCH_COLUMNS, tie_break=["row_id"], **common))


def match_to_reduced(production: DataFrame, pig_reduced: DataFrame, bot_reduced: DataFrame,
                     same_month: bool = False, with_depth: bool = False, with_source: bool = False,
                     partitions: int | None = None) -> DataFrame:
    """Matched values keyed by production row_id, from reduced candidates.

    ``production`` needs row_id, station, yymmdd_in, sample_date and depth.  Rows
    without a usable date or depth are omitted; callers left-join the result.
    """
    anchors = _date_key(production.select("row_id", "station", "yymmdd_in", "sample_date", "depth"),
                        "sample_date", "yymmdd_in", same_month)
    common = dict(anchor_id="row_id", anchor_date="_key", anchor_depth="depth", keys=["station"], days=1,
                  with_depth=with_depth, with_source=with_source, partitions=partitions)
    # Both sources in one band join and one aggregate; each column ranks ties in its own file order.
    both = pig_reduced.unionByName(bot_reduced, allowMissingColumns=True)
    ties = {**{c: ["file", "line_no"] for c in PIGMENT_MATCH_COLUMNS},
            **{c: ["row_id"] for c in BOTTLE_MATCH_COLUMNS}}
    return match_reduced(anchors, both, values=[*PIGMENT_MATCH_COLUMNS, *BOTTLE_MATCH_COLUMNS], tie_break=ties,
                         **common)


def match_sources(production: DataFrame, pigment_rows: DataFrame, bottle_rows: DataFrame,
                  same_month: bool = False, with_depth: bool = False, partitions: int | None = None) -> DataFrame:
    """Matched values keyed by production row_id (rows without a usable date or depth omitted)."""
    pig_reduced, bot_reduced = reduce_sources(pigment_rows, bottle_rows, same_month, partitions)
    return match_to_reduced(production, pig_reduced, bot_reduced, same_month, with_depth, partitions=partitions)


def pigment_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return pigments(spark, data_dir).select("file", "line_no", "station", "yyyymmdd", "depth", "chl")


def bottle_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.bottle(spark, data_dir).select("row_id", "station", "yyyymmdd", "sample_date", "depth",
                                                 *BOTTLE_MATCH_COLUMNS)


def matched_table(spark: SparkSession, data_dir: str, same_month: bool = False) -> DataFrame:
    """Every production row (missing as NULL) with the thirteen matched columns."""
    prod = tables.production(spark, data_dir)
    matches = match_sources(prod, pigment_candidates(spark, data_dir), bottle_candidates(spark, data_dir),
                            same_month=same_month, partitions=match_partitions(spark, data_dir))
    return (prod.join(matches, "row_id", "left")
            .select(*_PRODUCTION_OUT, *MATCH_COLUMNS))


def match_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every production row and stage the result partitioned by sampling year.

    Returns the staged table as read back, so later steps start from materialised
    rows rather than the whole matching plan.
    """
    def build() -> DataFrame:
        return matched_table(spark, data_dir).withColumn(
            "sample_year", F.year(parse_compact_date("yymmdd_in")))

    return (staged(spark, f"matched|{data_dir}", build, partition_by=["sample_year"])
            .select(*_PRODUCTION_OUT, *MATCH_COLUMNS))


def match_production_same_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching with the one-day window as integer arithmetic on yyyymmdd.

    19990131 reaches 19990130 but not 19990201, as in the original processing.
    """
    return matched_table(spark, data_dir, same_month=True).select("row_id", *MATCH_COLUMNS)


def nearest_chl_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chlorophyll of the nearest-depth valid pigment sample, with its depth and the gap."""
    prod = tables.production(spark, data_dir)
    pig = pigments(spark, data_dir).select("file", "line_no", "station", "yyyymmdd", "depth", "chl")
    pig = pig.withColumn("sample_date", parse_compact_date("yyyymmdd"))
    m = nearest_valid_join(prod, pig, anchor_id="row_id", anchor_date="sample_date", anchor_depth="depth",
                           cand_date="sample_date", cand_depth="depth", values=["chl"], keys=["station"],
                           tie_break=["file", "line_no"], with_depth=True, partitions=match_partitions(spark, data_dir))
    return (prod.select("row_id").join(m, "row_id", "left")
            .select("row_id", "chl", "chl_depth", F.col("chl_gap").alias("depth_gap")))


def match_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample behind every matched value, and how far it lies from the production row.

    Matching has no depth limit, so a value may come from far below or above.  One row per production
    row and variable with a value.  Bottle samples are named by ``source_row_id``, pigment samples by
    ``file`` and ``line_no``; gaps are the sample's depth and date minus the production row's.
    """
    prod = tables.production(spark, data_dir)
    partitions = match_partitions(spark, data_dir)
    reduced = reduce_sources(pigment_candidates(spark, data_dir), bottle_candidates(spark, data_dir), partitions=partitions)
    matches = match_to_reduced(prod, *reduced, with_source=True, partitions=partitions)

    def found(v: str) -> Column:
        source = F.col(f"{v}_source")
        pigment = v in PIGMENT_MATCH_COLUMNS
        return F.struct(F.lit(v).alias("variable"), F.col(v).alias("value"),
                        (F.lit(None).cast("long") if pigment else source["row_id"]).alias("source_row_id"),
                        (source["file"] if pigment else F.lit(None).cast("string")).alias("file"),
                        (source["line_no"] if pigment else F.lit(None).cast("long")).alias("line_no"),
                        (source["depth"] - F.col("_depth")).alias("depth_gap"),
                        F.date_diff(source["date"], "_date").alias("day_gap"))

    anchors = prod.select("row_id", F.col("depth").alias("_depth"), F.col("sample_date").alias("_date"))
    return (anchors.join(matches, "row_id").select("row_id", F.inline(F.array(*[found(v) for v in MATCH_COLUMNS])))
            .where(F.col("value").isNotNull()))


def band_join_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each production row's candidate band in bottle, and how many have a valid temp."""
    prod = tables.production(spark, data_dir).select("row_id", "station", "sample_date")
    bot = tables.bottle(spark, data_dir).select("station", "sample_date", "temp", "depth")
    valid = F.col("temp").isNotNull() & F.col("depth").isNotNull()
    return band_counts(prod, bot, anchor_id="row_id", anchor_date="sample_date", cand_date="sample_date",
                       keys=["station"], measures={"valid_temp": valid})


def month_boundary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production rows and columns whose match differs between calendar-day and integer windows."""
    cal = match_production(spark, data_dir).select("row_id", *MATCH_COLUMNS)
    same = match_production_same_month(spark, data_dir)
    pairs = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(f"a.{c}").alias("calendar_value"),
                               F.col(f"b.{c}").alias("same_month_value")) for c in MATCH_COLUMNS])
    return (cal.alias("a").join(same.alias("b"), "row_id")
            .select("row_id", F.inline(pairs))
            .where(~F.col("calendar_value").eqNullSafe(F.col("same_month_value"))))


def station_depth_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean matched temperature and pp per station and nominal depth level."""
    m = match_production(spark, data_dir)
    d = parse_compact_date("yymmdd_in")
    series = (m.select("station", F.trunc(d, "month").alias("month_start"),
                       snap_to_levels(F.col("depth")).alias("level"), "temp", "pp")
              .where(F.col("month_start").isNotNull())
              .groupBy("station", "month_start", "level")
              .agg(F.count(F.lit(1)).alias("samples"), F.avg("temp").alias("mean_temp"),
                   F.avg("pp").alias("mean_pp")))
    names = tables.stations(spark, data_dir).select(
        "station", F.regexp_replace("name", r"(?U)^\s+|\s+$", "").alias("name"))
    return (series.join(names, "station", "left")
            .select("station", "name", "month_start", "level", "samples", "mean_temp", "mean_pp"))


# DuckDB statement of the band sizes: a correlated count over a calendar-day range.
BAND_JOIN_PAIRS_SQL = """
with p as (select row_id, station,
                  cast(try_strptime(cast(yymmdd_in as varchar), '%Y%m%d') as date) as d from production),
     b as (select station, depth, temp,
                  cast(try_strptime(cast(yyyymmdd as varchar), '%Y%m%d') as date) as d from bottle)
select p.row_id,
       (select count(*) from b where b.station = p.station and b.d between p.d - 1 and p.d + 1) as pairs,
       (select count(*) from b where b.station = p.station and b.d between p.d - 1 and p.d + 1
          and b.temp is not null and not isnan(b.temp) and b.temp <> -999
          and b.depth is not null and not isnan(b.depth) and b.depth <> -999) as valid_temp
from p
"""


def _clean_sql(col: str) -> str:
    return f"case when {col} = -999 or isnan({col}) then null else {col} end"


def _nearest_sql(source: str, col: str, ties: str) -> str:
    return (f"(select {col} from {source} s where s.station = p.station and s.k between p.k - 1 and p.k + 1 "
            f"and p.depth is not null and s.depth is not null and s.{col} is not null "
            f"order by abs(s.depth - p.depth), {ties} limit 1) as {col}")


def _band_key_sql(date: str, raw: str, same_month: bool) -> str:
    """The band key: the calendar date, or the raw yyyymmdd integer where it is a calendar date."""
    return f"case when {date} is not null then {raw} end" if same_month else date


def _match_tables_sql(same_month: bool = False) -> str:
    """Production rows p, bottle samples b and pigment samples pg, cleaned and with their band keys."""
    bottle_cols = ", ".join(f"{_clean_sql(c)} as {c}" for c in BOTTLE_MATCH_COLUMNS)
    return f"""
with p0 as (select row_id, station, yymmdd_in,
                   cast(try_strptime(cast(yymmdd_in as varchar), '%Y%m%d') as date) as d,
                   {_clean_sql("depth")} as depth from production),
     p as (select *, {_band_key_sql("d", "yymmdd_in", same_month)} as k from p0),
     b0 as (select row_id, station, yyyymmdd,
                   cast(try_strptime(cast(yyyymmdd as varchar), '%Y%m%d') as date) as d,
                   {_clean_sql("depth")} as depth, {bottle_cols} from bottle),
     b as (select *, {_band_key_sql("d", "yyyymmdd", same_month)} as k from b0),
     t as (select file, line_no, regexp_extract_all(split_part(line, '/', 1), '[^ \\t]+') as tok
           from pigment_lines where line_no > 51),
     raw as (select file, line_no, cast(regexp_extract(file, 'station_([0-9]+)', 1) as bigint) as station,
                    try_cast(tok[2] as bigint) as ymd, try_cast(tok[8] as double) as depth,
                    try_cast(tok[24] as double) as chl from t where len(tok) > 0),
     pg0 as (select file, line_no, station, ymd,
                    cast(try_strptime(cast(nullif(ymd, -999) as varchar), '%Y%m%d') as date) as d,
                    {_clean_sql("depth")} as depth, {_clean_sql("chl")} as chl from raw),
     pg as (select *, {_band_key_sql("d", "ymd", same_month)} as k from pg0)"""


def _match_production_sql(same_month: bool = False) -> str:
    picks = [_nearest_sql("pg", "chl", "s.file, s.line_no")]
    picks += [_nearest_sql("b", c, "s.row_id") for c in BOTTLE_MATCH_COLUMNS]
    return f"""{_match_tables_sql(same_month)}
select p.row_id, {", ".join(picks)}
from p"""


# DuckDB statement of the matching: for each column, a correlated nearest-depth pick.
MATCH_PRODUCTION_SQL = _match_production_sql()

# The same with the one-day window as integer arithmetic on yyyymmdd.
MATCH_PRODUCTION_SAME_MONTH_SQL = _match_production_sql(same_month=True)


def _match_provenance_sql() -> str:
    def picked(v: str) -> str:
        pigment = v in PIGMENT_MATCH_COLUMNS
        source, names, ties = (("pg", "null::bigint as source_row_id, s.file, s.line_no", "s.file, s.line_no") if pigment
                               else ("b", "s.row_id as source_row_id, null::varchar as file, null::bigint as line_no", "s.row_id"))
        return f"""select p.row_id, '{v}' as variable, m.* from p, lateral (
    select s.{v} as value, {names}, s.depth - p.depth as depth_gap, date_diff('day', p.d, s.d) as day_gap
    from {source} s where s.station = p.station and s.d between p.d - 1 and p.d + 1 and p.depth is not null
      and s.depth is not null and s.{v} is not null order by abs(s.depth - p.depth), {ties} limit 1) m"""
    return _match_tables_sql() + "\n" + "\nunion all ".join(picked(v) for v in MATCH_COLUMNS)


# DuckDB statement of the samples behind the matched values: a lateral top-1 per variable.
MATCH_PROVENANCE_SQL = _match_provenance_sql()


def _nearest_chl_sql() -> str:
    return f"""
with p as (select row_id, station, cast(try_strptime(cast(yymmdd_in as varchar), '%Y%m%d') as date) as d,
                  {_clean_sql("depth")} as depth from production),
     pg as (select file, line_no, station, cast(try_strptime(cast(yyyymmdd as varchar), '%Y%m%d') as date) as d,
                   depth, chl from ({INGEST_PIGMENT_TEXT_SQL}))
select p.row_id, m.chl, m.depth as chl_depth, m.gap as depth_gap
from p left join lateral (
    select s.chl, s.depth, abs(s.depth - p.depth) as gap from pg s
    where s.station = p.station and s.d between p.d - 1 and p.d + 1
      and p.depth is not null and s.depth is not null and s.chl is not null
    order by abs(s.depth - p.depth), s.file, s.line_no limit 1) m on true"""


# DuckDB statement of the nearest chlorophyll pick, a lateral top-1 per production row.
NEAREST_CHL_MATCH_SQL = _nearest_chl_sql()


def _station_depth_series_sql() -> str:
    levels = " ".join(f"when abs(depth - {lv}) <= {DEPTH_LEVEL_TOLERANCE} then {lv}" for lv in DEPTH_LEVELS)
    temp = _nearest_sql("b", "temp", "s.row_id")
    # Unicode white space: the ASCII class, vertical tab, next line and the separator category.
    space = r"[\s\x{0B}\x{85}\pZ]"
    return f"""
with p0 as (select row_id, station, cast(try_strptime(cast(yymmdd_in as varchar), '%Y%m%d') as date) as d,
                  {_clean_sql("depth")} as depth, {_clean_sql("pp")} as pp from production),
     p as (select *, d as k from p0),
     b0 as (select row_id, station, cast(try_strptime(cast(yyyymmdd as varchar), '%Y%m%d') as date) as d,
                  {_clean_sql("depth")} as depth, {_clean_sql("temp")} as temp from bottle),
     b as (select *, d as k from b0),
     m as (select p.station, p.d, p.depth, p.pp, {temp} from p),
     s as (select station, cast(date_trunc('month', d) as date) as month_start,
                  case {levels} else depth end as level, temp, pp from m where d is not null),
     g as (select station, month_start, level, count(*) as samples, avg(temp) as mean_temp,
                  avg(pp) as mean_pp from s group by 1, 2, 3)
select g.station, regexp_replace(st.name, '^{space}+|{space}+$', '', 'g') as name,
       g.month_start, g.level, g.samples, g.mean_temp, g.mean_pp
from g left join stations st on st.station = g.station"""


# DuckDB statement of the monthly station and level series over the nearest-temp match.
STATION_DEPTH_SERIES_SQL = _station_depth_series_sql()
