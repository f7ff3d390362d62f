from pyspark.sql import functions as F
from obsflow.operators.sequence import ordered_split, row_position, seasonal_decompose, sliding_sequences


def test_sliding_windows_small_case(spark):
    df = spark.createDataFrame([(i, float(i), 10.0 * i) for i in range(5)], "pos long, f double, y double")
    got = sliding_sequences(df, "pos", ["f"], "y", 2).orderBy("pos").collect()
    assert [([x[0] for x in r.features], r.label) for r in got] == [([0.0, 1.0], 20.0), ([1.0, 2.0], 30.0),
                                                                   ([2.0, 3.0], 40.0)]


def test_windows_span_blocks(spark):
    df = spark.range(1000).select(F.col("id").alias("pos"), F.col("id").cast("double").alias("f"),
                                  (F.col("id") * 2.0).alias("y"))
    got = sliding_sequences(df, "pos", ["f"], "y", 7, block=50).orderBy("pos").collect()
    assert len(got) == 993
    assert all([x[0] for x in r.features] == [float(r.pos + k) for k in range(7)] and r.label == 2.0 * (r.pos + 7)
               for r in got)


def test_ordered_split_counts(spark):
    df = spark.range(90).withColumnRenamed("id", "pos")
    counts = {r.split: r["count"] for r in ordered_split(df, "pos", 90).groupBy("split").count().collect()}
    assert counts == {"train": 62, "val": 13, "test": 15}


def test_row_position_matches_global_order(spark):
    df = spark.range(500).select(((F.col("id") * 7919) % 101).alias("k"), F.col("id").alias("row_id"),
                                 (F.col("id") % 3).alias("g")).repartition(7)
    got = row_position(df, ["k", "row_id"], partitions=5).select("row_id", "pos").collect()
    want = sorted(df.collect(), key=lambda r: (r.k, r.row_id))
    assert {r.row_id: r.pos for r in got} == {r.row_id: i for i, r in enumerate(want)}
    per = row_position(df, ["k", "row_id"], series_by=["g"], partitions=4).collect()
    for g in range(3):
        mine = sorted((r for r in per if r.g == g), key=lambda r: r.pos)
        assert [r.pos for r in mine] == list(range(len(mine)))
        assert [(r.k, r.row_id) for r in mine] == sorted((r.k, r.row_id) for r in mine)


def test_seasonal_decompose_small_case(spark):
    vals = [1, -1, 3, 4, 2, 6, 7, 5, 9]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "pos long, v double")
    got = seasonal_decompose(df, "pos", "v", 3).orderBy("pos").collect()
    assert [r.trend for r in got] == [None, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, None]
    assert [round(r.seasonal, 12) for r in got] == [1.0, -2.0, 1.0] * 3
    assert all(abs(r.residual) < 1e-12 for r in got if r.residual is not None)


def test_score_windows_across_blocks(spark):
    from obsflow.operators.sequence import score_windows

    rows = spark.range(40).selectExpr("id as pos", "id * 2.0 as x", "id * 1.0 as y")
    sums = lambda steps, length: [float(steps[k:k + length].sum()) for k in range(len(steps) - length)]
    got = {r.pos: (r.label, r.prediction) for r in score_windows(rows, "pos", ["x"], "y", 4, sums, block=7).collect()}
    assert got == {w: (w + 4.0, 2.0 * (4 * w + 6)) for w in range(36)}
    assert score_windows(rows.limit(3), "pos", ["x"], "y", 4, sums).count() == 0
