import math
import os

import duckdb
import pytest

from obsflow.plans import cleaning, ingest, matching, revisions
from obsflow.presets import MATCH_COLUMNS

CASES = [
    ("bottle_null_counts", ingest.bottle_null_counts, ingest.BOTTLE_NULL_COUNTS_SQL),
    ("production_distinct_dates", ingest.production_distinct_dates, ingest.PRODUCTION_DISTINCT_DATES_SQL),
    ("latest_bottle_records", ingest.latest_bottle_records, ingest.LATEST_BOTTLE_RECORDS_SQL),
    ("late_arrivals", ingest.late_arrivals, ingest.LATE_ARRIVALS_SQL),
    ("areal_production", ingest.areal_production, ingest.AREAL_PRODUCTION_SQL),
    ("production_clean_types", ingest.production_clean_types, ingest.PRODUCTION_CLEAN_TYPES_SQL),
    ("band_join_pairs", matching.band_join_pairs, matching.BAND_JOIN_PAIRS_SQL),
    ("pp_histogram", cleaning.pp_histogram, cleaning.PP_HISTOGRAM_SQL),
    ("snap_depth_levels", cleaning.snap_depth_levels, cleaning.SNAP_DEPTH_LEVELS_SQL),
    ("match_production", lambda spark, d: matching.match_production(spark, d).select("row_id", *MATCH_COLUMNS),
     matching.MATCH_PRODUCTION_SQL),
    ("match_production_same_month", matching.match_production_same_month,
     matching.MATCH_PRODUCTION_SAME_MONTH_SQL),
    ("ingest_pigment_text", ingest.ingest_pigment_text, ingest.INGEST_PIGMENT_TEXT_SQL),
    ("first_rows", ingest.first_rows, ingest.FIRST_ROWS_SQL),
    ("bottle_column_stats", ingest.bottle_column_stats, ingest.BOTTLE_COLUMN_STATS_SQL),
    ("match_provenance", matching.match_provenance, matching.MATCH_PROVENANCE_SQL),
    ("revised_values", revisions.revised_values, revisions.REVISED_VALUES_SQL),
    ("nearest_chl_match", matching.nearest_chl_match, matching.NEAREST_CHL_MATCH_SQL),
    ("trim_matched", cleaning.trim_matched, cleaning.TRIM_MATCHED_SQL),
    ("station_depth_series", matching.station_depth_series, matching.STATION_DEPTH_SERIES_SQL),
]


def _sort_key(row):
    # Floats enter the sort key at six significant digits, so rounding noise does not reorder rows.
    return repr(tuple(f"{v:.6g}" if isinstance(v, float) else v for v in row))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got, want):
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=_sort_key), sorted(want, key=_sort_key)):
        assert len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)), (g, w)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_duckdb(spark, name, job, sql, scale):
    from conftest import data_dir
    d = data_dir(scale)
    if not os.path.isdir(d):
        pytest.skip(f"no {scale} tables")
    con = duckdb.connect()
    for t in ("production", "bottle", "pigment_lines", "stations", "variable_units"):
        con.execute(f"create view {t} as select * from read_parquet('{d}/{t}.parquet')")
    want = con.execute(sql).fetchall()
    got = [tuple(r) for r in job(spark, d).collect()]
    assert_same_rows(got, [tuple(r) for r in want])
