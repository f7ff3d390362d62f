"""Parsing whitespace-separated pigment text files.

Each file starts with a preamble of fixed length.  On every later line a '/' starts
a remark that runs to the end of the line; the rest splits on runs of blanks and
tabs and maps by position onto a declared 29-field schema.  Fields that do not
parse, NaN and -999 become NULL; missing trailing fields are NULL and extra fields
are ignored.  All of this is native Spark string functions, so it runs in the scan's
tasks with whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.operators.sequence import row_position
from obsflow.presets import (MISSING_SENTINEL, PIGMENT_FIELDS, PIGMENT_LONG_FIELDS,
                             PIGMENT_PREAMBLE_LINES)
from obsflow.sources.tables import with_station_from_file

PIGMENT_SCHEMA = T.StructType(
    [T.StructField(f, T.LongType() if f in PIGMENT_LONG_FIELDS else T.DoubleType(), True)
     for f in PIGMENT_FIELDS])


def strip_remark(line: Column) -> Column:
    """The part of a line before its first '/'."""
    return F.substring_index(line, "/", 1)


def split_fields(line: Column) -> Column:
    """Tokens separated by runs of blanks and tabs."""
    return F.regexp_extract_all(line, F.lit(r"[^ \t]+"), F.lit(0))


def numbers(tokens: Column, sentinel: float = MISSING_SENTINEL) -> Column:
    """All tokens as doubles, each parsed once; NULL where one does not parse or is missing."""
    return F.transform(F.transform(tokens, lambda t: t.try_cast("double")),
                       lambda v: F.when(~F.isnan(v) & (v != F.lit(sentinel)), v))


def typed_field(tokens: Column, values: Column, index: int, field: T.StructField, sentinel: float = MISSING_SENTINEL) -> Column:
    """A field by its place among a line's ``tokens`` or, unless it is a whole number, their :func:`numbers`."""
    if isinstance(field.dataType, T.LongType):
        v = F.try_element_at(tokens, F.lit(index + 1)).try_cast("long")
        return F.when(v != F.lit(int(sentinel)), v)
    return F.try_element_at(values, F.lit(index + 1))


def parse_lines(lines: DataFrame, schema: T.StructType = PIGMENT_SCHEMA,
                preamble: int = PIGMENT_PREAMBLE_LINES, with_pos: bool = True) -> DataFrame:
    """Typed rows from (file, line_no, line): one per line with at least one field.

    Adds ``station`` (from the file path) and, with ``with_pos``, ``pos``: the line's
    rank among kept lines of its file from 0, computed without a per-file window so
    a very large file is still numbered by many tasks.
    """
    data = strip_remark(F.col("line"))
    kept = lines.where((F.col("line_no") > F.lit(preamble)) & data.rlike(r"[^ \t]")).select("file", "line_no", data.alias("_data"))
    if with_pos:
        # Numbered as text: sorting reads its input twice, and fields take longer to parse than lines to move.
        kept = row_position(kept, order_by=["line_no"], series_by=["file"], name="pos")
    front = ["file", "line_no"] + (["pos"] if with_pos else [])
    # Exploding an array of one keeps Spark from splitting a line anew for each of its fields.
    split = (kept.select(*front, F.explode(F.array(split_fields(F.col("_data")))).alias("_tok"))
             .select(*front, "_tok", F.explode(F.array(numbers(F.col("_tok")))).alias("_values")))
    typed = split.select(*front, *[typed_field(F.col("_tok"), F.col("_values"), i, f).alias(f.name) for i, f in enumerate(schema.fields)])
    return with_station_from_file(typed).select("file", "line_no", "station", *front[2:], *[f.name for f in schema.fields])


def line_kinds(lines: DataFrame, preamble: int = PIGMENT_PREAMBLE_LINES) -> DataFrame:
    """Per file: data lines kept, remark-only lines and blank lines after the preamble."""
    body = lines.where(F.col("line_no") > F.lit(preamble))
    has_fields = F.size(split_fields(strip_remark(F.col("line")))) > 0
    blank = F.size(split_fields(F.col("line"))) == 0
    return body.groupBy("file").agg(
        F.count_if(has_fields).alias("kept"),
        F.count_if(~has_fields & ~blank).alias("remark_only"),
        F.count_if(blank).alias("blank"))
