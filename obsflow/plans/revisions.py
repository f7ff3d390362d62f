"""What re-sent and revised records changed in the delivered tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.operators.clean import sentinel_to_null
from obsflow.presets import BOTTLE_FILE_FIELDS, PRODUCTION_FILE_FIELDS
from obsflow.sources import tables


def changed_values(versions: DataFrame, variables: Sequence[str]) -> DataFrame:
    """One row per version and variable that differs from the sample's version just before it.

    Rows with one ``id`` are versions of a sample in order of loaded_at, then row_id.  Missing values
    (NULL, NaN and -999) are equal to each other and come out as NULL.
    """
    rows = sentinel_to_null(versions, variables)
    now = F.struct(*variables)
    before = F.lag(now).over(Window.partitionBy("id").orderBy("loaded_at", "row_id"))
    pairs = rows.select("row_id", "id", now.alias("now"), before.alias("before")).where(F.col("before").isNotNull())
    values = F.array(*[F.struct(F.lit(v).alias("variable"), F.col("before")[v].cast("double").alias("old_value"),
                                F.col("now")[v].cast("double").alias("new_value"),
                                (~F.col("before")[v].eqNullSafe(F.col("now")[v])).alias("changed")) for v in variables])
    return pairs.select("row_id", "id", F.inline(F.filter(values, lambda v: v["changed"]))).drop("changed")


def revised_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that a later version of a production or bottle record changed."""
    parts = []
    for source, fields in (("production", PRODUCTION_FILE_FIELDS), ("bottle", BOTTLE_FILE_FIELDS)):
        changes = changed_values(tables.read_table(spark, data_dir, source), ["station", *fields[1:]])
        parts.append(changes.select(F.lit(source).alias("source"), "*"))
    return parts[0].unionByName(parts[1])


def _revised_values_sql() -> str:
    def changes(source: str, fields: Sequence[str]) -> str:
        names = ["station", *fields[1:]]
        cleaned = ", ".join(f"case when {c} = -999 or isnan({c}::double) then null else {c}::double end as {c}" for c in names)
        return f"""
select '{source}' as source, row_id, id, variable, old_value, new_value
from (select *, lag(new_value) over w as old_value, row_number() over w as version
      from (select row_id, id, loaded_at, {cleaned} from {source})
           unpivot include nulls (new_value for variable in ({", ".join(names)}))
      window w as (partition by id, variable order by loaded_at, row_id))
where version > 1 and old_value is distinct from new_value"""
    return changes("production", PRODUCTION_FILE_FIELDS) + "\nunion all" + changes("bottle", BOTTLE_FILE_FIELDS)


# DuckDB statement of the revisions: one row per value, compared with the version before.
REVISED_VALUES_SQL = _revised_values_sql()
