"""How jobs distribute their rows, and the reports written beside their results."""

from pyspark.sql import functions as F

from obsflow.operators.clean import chauvenet_each, chauvenet_grouped
from obsflow.operators.match import nearest_valid_join
from obsflow.operators.stats import correlation_matrix
from obsflow.plans import cleaning, ingest
from obsflow.session import new_run_dir, staged


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_screens_never_shuffle_rows_by_group_alone(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").cast("double").alias("x"),
                                    F.lit(1.0).alias("y"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = [line for line in plan(chauvenet_grouped(rows, "x", ["g"])).splitlines() if "Join" in line]
        assert joined and all("_salt" in line for line in joined)
        assert "Exchange" not in plan(chauvenet_each(rows, ["x", "y"], keep=["g"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_matching_by_station_with_ties_and_missing_values(spark):
    anchors = spark.createDataFrame([(1, "a", 5, 20.0), (2, "a", 5, 10.0), (3, "b", 5, 20.0), (4, None, 5, 20.0)],
                                    "row_id long, station string, day long, depth double")
    # Station a: equal gaps above and below (row 7 is first in the file), and a nearer row without a value.
    found = spark.createDataFrame([(9, "a", 5, 10.0, 1.0), (7, "a", 6, 30.0, 2.0), (8, "a", 4, 21.0, None),
                                   (5, "a", 7, 20.0, 3.0), (6, None, 5, 20.0, 4.0), (4, "a", 5, None, 5.0)],
                                  "row_id long, station string, day long, depth double, v double")
    got = nearest_valid_join(anchors, found, anchor_id="row_id", anchor_date="day", anchor_depth="depth", cand_date="day",
                             cand_depth="depth", values=["v"], keys=["station"], with_depth=True).collect()
    assert {r["row_id"]: (r["v"], r["v_depth"], r["v_gap"]) for r in got} == {
        1: (2.0, 30.0, 10.0), 2: (1.0, 10.0, 0.0), 3: (None, None, None), 4: (None, None, None)}


def test_matching_joins_no_candidates_to_rows(spark):
    rows = spark.createDataFrame([(1, 5, 20.0, 1.0)], "row_id long, day long, depth double, v double")
    assert "Join" not in plan(nearest_valid_join(rows, rows, anchor_id="row_id", anchor_date="day", anchor_depth="depth",
                                                 cand_date="day", cand_depth="depth", values=["v"]))


def test_correlations_of_constant_columns_and_empty_tables(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0)], "a double, b double, c double")
    got = [tuple(r) for r in correlation_matrix(rows, ["a", "b", "c"]).collect()]
    assert got == [("a", "a", 1.0), ("a", "b", 1.0), ("a", "c", None), ("b", "a", 1.0), ("b", "b", 1.0),
                   ("b", "c", None), ("c", "a", None), ("c", "b", None), ("c", "c", None)]
    assert [r["corr"] for r in correlation_matrix(rows.limit(0), ["a"]).collect()] == [None]


def test_line_kinds_are_written_per_file(spark, sf001):
    rows = ingest.ingest_pigment_text(spark, sf001).groupBy("file").count().collect()
    kinds = {r["file"]: r["kept"] for r in ingest.pigment_line_kinds(spark, sf001).collect()}
    assert {f: n for f, n in kinds.items() if n} == {r["file"]: r["count"] for r in rows}


def test_staged_tables_follow_their_input(spark):
    folder = new_run_dir(spark, "input")
    read = lambda: staged(spark, f"copy|{folder}", lambda: spark.read.parquet(f"{folder}/t*.parquet")).count()
    spark.range(3).write.parquet(f"{folder}/t1.parquet")
    assert read() == 3
    spark.range(4).write.parquet(f"{folder}/t2.parquet")
    assert read() == 7


def test_last_step_of_cleaning_counts_the_set(spark, sf01):
    steps = cleaning.cleaning_row_counts(spark, sf01).toPandas().sort_values("step").groupby("feature_set").last()
    assert steps["rows"].to_dict() == {s: df.count() for s, df in cleaning.feature_sets(spark, sf01).items()}
