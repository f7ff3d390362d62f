from pyspark.sql import functions as F

from obsflow.operators.clean import chauvenet, chauvenet_each, chauvenet_grouped, chauvenet_sequential, chauvenet_sets


def test_chauvenet_one_and_two_tails(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 6)], "x double")
    assert sorted(r.x for r in chauvenet(df, "x").collect()) == [2.0, 3.0, 4.0]
    assert sorted(r.x for r in chauvenet(df, "x", tails=2).collect()) == [1.0, 2.0, 3.0, 4.0, 5.0]


def test_chauvenet_order_matters(spark):
    df = spark.createDataFrame([(1.0, 50.0), (2.0, 10.0), (3.0, 11.0), (4.0, 12.0), (5.0, 13.0)],
                               "x double, y double").persist()
    xy, _ = chauvenet_sequential(df, ["x", "y"])
    yx, _ = chauvenet_sequential(df, ["y", "x"])
    assert [r.x for r in xy.collect()] == [3.0]
    assert sorted(r.x for r in yx.collect()) == [3.0, 4.0]


def test_constant_column_keeps_all_present(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (None,)], "x double")
    assert chauvenet(df, "x").count() == 2


def test_sets_agree_with_one_set_at_a_time(spark):
    rows = [(float(i), float((i * 37) % 11) + (40.0 if i == 7 else 0.0), float(i % 3)) for i in range(60)]
    df = spark.createDataFrame(rows, "a double, b double, c double").persist()
    keep, counts, total = chauvenet_sets(df, {"one": (F.lit(True), ["b", "a"]), "two": (F.col("c") > 0, ["a"])})
    seq_one, n_one = chauvenet_sequential(df, ["b", "a"])
    seq_two, n_two = chauvenet_sequential(df.where(F.col("c") > 0), ["a"])
    assert df.where(keep["one"]).collect() == seq_one.collect()
    assert df.where(keep["two"]).collect() == seq_two.collect()
    assert counts["one"][1:] == n_one and counts["two"][1:] == n_two and total == 60


def test_grouped_and_each_variable(spark):
    df = spark.createDataFrame([(g, float(v)) for g in ("p", "q") for v in range(1, 6)], "g string, x double")
    kept = chauvenet_grouped(df, "x", by=["g"]).select("g", "x").collect()
    assert sorted((r.g, r.x) for r in kept) == [(g, v) for g in ("p", "q") for v in (2.0, 3.0, 4.0)]
    wide = spark.createDataFrame([(i, float(i), None if i == 1 else float(i)) for i in range(1, 6)],
                                 "row_id int, u double, w double")
    each = chauvenet_each(wide, ["u", "w"], keep=["row_id"]).collect()
    assert sorted(r.row_id for r in each if r.variable == "u") == [2, 3, 4]
    assert sorted(r.row_id for r in each if r.variable == "w") == [3, 4]
