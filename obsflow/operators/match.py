"""Band joins and nearest-valid matching of observations.

For every anchor row and every value column, the candidates are rows with equal
keys (such as station) dated within ``days`` of the anchor; candidates whose depth
or that column is missing are skipped; the smallest absolute depth difference wins
and ties go to the smallest tie-break columns (file order).  Date closeness does not
rank and there is no depth limit.

Plan shape (no nested-loop join, no all-pairs step):

1. Candidates are reduced to one row per (keys, date, depth), keeping for each value
   column its first valid value in tie-break order.  This is a grouped aggregate with
   map-side combining, so a hot station or day is pre-aggregated before any shuffle,
   and the join side per key is bounded by the number of distinct depths.
2. Each anchor is exploded into the 2*days+1 dates of its band and sorted among the
   candidates of its keys and date by depth.  The last valid value above it and the
   first below it are carried along, so the work is that of the sort, however many
   candidates share a date.
3. One aggregate per anchor row picks, for every column at once, the smallest
   (|depth difference|, tie-break) among these two candidates of each date.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def band_dates(col: str | Column, days: int, dtype: T.DataType) -> Column:
    """Array of the keys within ``days`` of ``col``: calendar days for dates, integers otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.DateType):
        return F.sequence(F.date_sub(c, days), F.date_add(c, days))
    return F.sequence(c - F.lit(days), c + F.lit(days))


def band_join(left: DataFrame, right: DataFrame, *, left_date: str, right_date: str,
              keys: Sequence[str] = (), days: int = 1, how: str = "inner") -> DataFrame:
    """Rows of ``right`` with equal keys dated within ``days`` of each ``left`` row.

    The range condition becomes an equi-join on an exploded band column ``_band``.
    """
    dtype = left.schema[left_date].dataType
    exploded = left.withColumn("_band", F.explode(band_dates(left_date, days, dtype)))
    r = right.withColumnRenamed(right_date, "_band") if right_date != "_band" else right
    return exploded.join(r, on=[*keys, "_band"], how=how)


def within_bands(candidates: DataFrame, anchors: DataFrame, *, anchor_date: str, cand_date: str,
                 keys: Sequence[str] = (), days: int = 1) -> DataFrame:
    """The candidates that some anchor can match: equal keys, and dated within ``days`` of it.

    Worth its join where anchors are few, such as a batch of late rows spread over many years.
    """
    dates = band_dates(anchor_date, days, anchors.schema[anchor_date].dataType)
    bands = anchors.select(*keys, F.explode(dates).alias(cand_date)).distinct()
    return candidates.join(bands, [*keys, cand_date], "left_semi")


def _spread(df: DataFrame, partitions: int | None, *by: str) -> DataFrame:
    return df.repartition(partitions, *by) if partitions else df


def reduce_candidates(candidates: DataFrame, *, keys: Sequence[str], date: str, depth: str,
                      values: Sequence[str], tie_break: Sequence[str], partitions: int | None = None) -> DataFrame:
    """One row per (keys, date, depth) holding each column's first valid value.

    Output columns: keys, ``_band`` (the date), ``_cdepth``, and per value column a
    struct ``_v_<col>`` = (value, tie-break...) or NULL when no row is valid.
    ``partitions`` spreads the rows over that many, as in :func:`match_reduced`.
    """
    tie = [F.col(t) for t in tie_break]
    aggs = []
    for v in values:
        order = F.when(F.col(v).isNotNull(), F.struct(*tie))
        aggs.append(F.min_by(F.struct(F.col(v).alias("v"), *tie), order).alias(f"_v_{v}"))
    group = [*keys, "_band", "_cdepth"]
    dated = (candidates.where(F.col(date).isNotNull() & F.col(depth).isNotNull())
             .withColumns({"_band": F.col(date), "_cdepth": F.col(depth)}))
    return _spread(dated, partitions, *group).groupBy(*group).agg(*aggs)


def nearest_valid_join(anchors: DataFrame, candidates: DataFrame, *, anchor_id: str,
                       anchor_date: str, anchor_depth: str, cand_date: str, cand_depth: str,
                       values: Sequence[str], keys: Sequence[str] = (),
                       tie_break: Sequence[str] = ("row_id",), days: int = 1,
                       with_depth: bool = False, partitions: int | None = None) -> DataFrame:
    """Per anchor row, each value column from its nearest valid candidate in depth.

    ``anchors`` and ``candidates`` must already carry missing values as NULL and the
    band columns with the same type (dates for calendar days, integers for the
    integer-window variant).  Returns one row per anchor row whose date and depth are
    present, with ``anchor_id`` and one column per value (NULL when no candidate);
    with ``with_depth`` also ``<col>_depth`` and ``<col>_gap`` for each column.
    Anchors missing a date or depth are left out; callers left-join the result.
    """
    reduced = reduce_candidates(candidates, keys=keys, date=cand_date, depth=cand_depth,
                                values=values, tie_break=tie_break, partitions=partitions)
    return match_reduced(anchors, reduced, anchor_id=anchor_id, anchor_date=anchor_date,
                         anchor_depth=anchor_depth, values=values, keys=keys, tie_break=tie_break,
                         days=days, with_depth=with_depth, partitions=partitions)


def match_reduced(anchors: DataFrame, reduced: DataFrame, *, anchor_id: str, anchor_date: str,
                  anchor_depth: str, values: Sequence[str], keys: Sequence[str] = (),
                  tie_break: Sequence[str] | Mapping[str, Sequence[str]] = ("row_id",), days: int = 1,
                  with_depth: bool = False, with_source: bool = False, partitions: int | None = None) -> DataFrame:
    """:func:`nearest_valid_join` against candidates already reduced by :func:`reduce_candidates`.

    Reduced candidates can be stored once and matched by many anchor batches.
    Reduced tables of several sources can be unioned (``allowMissingColumns``) and
    matched in one join and one aggregate; ``tie_break`` then maps each value column
    to its own source's tie-break columns.  With ``with_source``, ``<col>_source`` names the
    candidate that a value came from: its tie-break columns, ``date`` and ``depth``.
    A task sorts its rows by depth in memory; more ``partitions`` than the session's keep its share
    small on large tables.
    """
    a = (anchors
         .where(F.col(anchor_date).isNotNull() & F.col(anchor_depth).isNotNull())
         .select(F.col(anchor_id).alias("_aid"), *keys, F.col(anchor_depth).alias("_depth"), F.lit(1).alias("_anchor"),
                 F.explode(band_dates(anchor_date, days, anchors.schema[anchor_date].dataType)).alias("_band")))
    ties = {v: tie_break[v] if isinstance(tie_break, Mapping) else tie_break for v in values}
    offered = reduced.na.drop(subset=list(keys)) if keys else reduced
    offered = offered.select(*keys, "_band", F.col("_cdepth").alias("_depth"), F.lit(0).alias("_anchor"), *[
        F.when(F.col(f"_v_{v}").isNotNull(), F.struct(F.col("_cdepth").alias("d"), f"_v_{v}")).alias(f"_c_{v}") for v in values])
    rows = _spread(a.unionByName(offered, allowMissingColumns=True), partitions, *keys, "_band")
    # Candidates come before anchors of the same depth in both directions.
    day = Window.partitionBy(*keys, "_band").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    above, below = day.orderBy("_depth", "_anchor"), day.orderBy(F.desc("_depth"), "_anchor")
    near = rows.select("_aid", "_band", "_depth", "_anchor", *[
        F.last(f"_c_{v}", ignorenulls=True).over(w).alias(f"{side}_{v}")
        for side, w in (("_above", above), ("_below", below)) for v in values]).where("_anchor = 1")

    date = [F.col("_band").alias("b")] if with_source else []

    def ranked(side: str, v: str) -> Column:
        """Gap and tie-break of a candidate, then what is taken from it."""
        c = F.col(f"{side}_{v}")
        value = c[f"_v_{v}"]
        return F.when(c.isNotNull(), F.struct(F.abs(F.col("_depth") - c["d"]).alias("g"), *[value[t].alias(f"t{i}") for i, t in enumerate(ties[v])],
                                              value["v"].alias("v"), c["d"].alias("d"), *date))

    aggs = [F.min(F.least(ranked("_above", v), ranked("_below", v))).alias(f"_m_{v}") for v in values]
    best = _spread(near, partitions, "_aid").groupBy("_aid").agg(*aggs)
    cols = [F.col("_aid").alias(anchor_id)]
    for v in values:
        cols.append(F.col(f"_m_{v}.v").alias(v))
        if with_depth:
            cols += [F.col(f"_m_{v}.d").alias(f"{v}_depth"), F.col(f"_m_{v}.g").alias(f"{v}_gap")]
        if with_source:
            cols.append(F.struct(*[F.col(f"_m_{v}.t{i}").alias(t) for i, t in enumerate(ties[v])],
                                 F.col(f"_m_{v}.b").alias("date"), F.col(f"_m_{v}.d").alias("depth")).alias(f"{v}_source"))
    return best.select(*cols)


def band_counts(anchors: DataFrame, candidates: DataFrame, *, anchor_id: str, anchor_date: str,
                cand_date: str, keys: Sequence[str] = (), days: int = 1,
                measures: dict[str, Column] | None = None) -> DataFrame:
    """Per anchor, the number of candidates in its band (and conditional counts).

    Candidates are first counted per (keys, date), so repeated and hot rows cost one
    row each on the join side.  ``measures`` maps an output name to a boolean
    condition on candidate rows.  Anchors without a date get zeros.
    """
    measures = measures or {}
    per_day = (candidates.where(F.col(cand_date).isNotNull())
               .groupBy(*keys, F.col(cand_date).alias("_band"))
               .agg(F.count(F.lit(1)).alias("_pairs"),
                    *[F.count_if(cond).alias(f"_{name}") for name, cond in measures.items()]))
    dtype = anchors.schema[anchor_date].dataType
    a = anchors.select(F.col(anchor_id).alias("_aid"), *keys,
                       F.explode_outer(F.when(F.col(anchor_date).isNotNull(),
                                              band_dates(anchor_date, days, dtype))).alias("_band"))
    joined = a.join(per_day, on=[*keys, "_band"], how="left")
    return (joined.groupBy("_aid")
            .agg(F.coalesce(F.sum("_pairs"), F.lit(0)).cast("long").alias("pairs"),
                 *[F.coalesce(F.sum(f"_{n}"), F.lit(0)).cast("long").alias(n) for n in measures])
            .withColumnRenamed("_aid", anchor_id))
