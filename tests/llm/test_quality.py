from math import comb

from pyspark.sql import functions as F

from obsflow.llm import quality


def brute_counts(text):
    words = text.encode().split()
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(hit))


def test_text_counts_equal_direct_counts(spark):
    texts = ["", " \n\t", "a b c d e " * 7, "x\ny\nx\n\nx", "É| # ünder score wide  a&b", "a a a a a a",
             "one two three four five six one two three four five seven", "\x0b\x0cq\r\n" * 5, "ab " * 9000]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(99, None)], "id int, text string")
    got = {r.id: (r.c.words.n_words, r.c.words.word_chars, r.c.marks.n_symbols, r.c.lines.n_dup_lines,
                  r.c.words.n_repeat_words)
           for r in rows.select("id", quality.text_counts().alias("c")).collect()}
    small = {i: brute_counts(t) for i, t in enumerate(texts[:-1])}
    assert {i: got[i] for i in small} == small
    assert got[8] == (9000, 18000, 0, 0, 9000) and got[99] == (0, 0, 0, 0, 0)


def test_binomial_tail_is_exact_and_never_too_small(spark):
    cases = [(0, 10), (3, 200), (40, 1000), (9, 200), (10, 200), (0, 0)]
    got = [r.p for r in spark.createDataFrame(cases, "k long, n long").coalesce(1)
           .select(quality.binomial_tail(F.col("k"), F.col("n"), 0.05).alias("p")).collect()]
    for (k, n), p in zip(cases, got):
        want = 1.0 if k >= 0.05 * n else sum(comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1))
        assert abs(p - want) < 1e-9 * max(want, 1e-3)
    short, full = spark.range(1).select(quality.binomial_tail(F.lit(400), F.lit(10000), 0.05, 20),
                                        quality.binomial_tail(F.lit(400), F.lit(10000), 0.05)).first()
    assert full <= short < 10 * full


def test_cutoffs_keep_false_rejections_low(spark):
    # Good scores below 1, bad ones above 4; stratum "few" has too few labels for any guarantee.
    rows = ([("many", i % 100 / 101, True) for i in range(1000)] + [("many", 4.0 + i % 5, False) for i in range(200)]
            + [("few", 0.1, True)] * 10 + [("few", 9.0, False)] * 10)
    got = quality.certified_cutoffs(spark.createDataFrame(rows, "stratum string, score double, good boolean")).collect()
    assert [(r.stratum, r.cutoff_step) for r in got] == [("many", 8)]


def test_judging_odd_rows(spark):
    good = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame(
        [(i, good, "en", "a") for i in range(200)] + [(1000 + i, good.upper(), "en", "a") for i in range(50)]
        + [(2000, None, None, None), (None, good, None, "b"), (2001, "short", "en", "b"), (2001, "short", "en", "b")],
        "doc_id long, text string, lang string, counts string")
    labels = spark.createDataFrame([(i, 1) for i in range(200)] + [(1000 + i, 0) for i in range(25)] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, i) for i in range(200)] + [(True, 0)]
    assert quality.keep_good(docs.limit(0), labels).count() == 0
    assert quality.keep_good(docs, labels.limit(0)).count() == 251
