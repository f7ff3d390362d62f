import random

from pyspark.sql import functions as F

from obsflow.llm import urls

RULES = (("com/", "allow"), ("bad.com/en/", "block"), ("www.bad.com/en/", "allow"), ("net/", "block"))


def test_parts_and_longest_rule(spark):
    cases = {
        "HTTP://WWW.Bad.COM/en/x?q=/de/": ("www.bad.com", "/en/x", "www.bad.com/en/"),
        "http://a.bad.com/en/#/": ("a.bad.com", "/en/", "bad.com/en/"),
        "x://notbad.com/en/": ("notbad.com", "/en/", "com/"),
        "http://bad.com/En/": ("bad.com", "/En/", "com/"),
        "http://com": ("com", "", None), "http://É.COM?x": ("É.com", "", None),
        "a://b://c/d": ("b:", "//c/d", None), "no scheme/net/": ("", "", None), "": ("", "", None), None: ("", "", None),
    }
    host, path = urls.url_parts(F.col("url"))
    rows = spark.createDataFrame([(u,) for u in cases], "url string").select("url", host.alias("h"), path.alias("p"))
    got = {r.url: (r.h, r.p, r.r) for r in rows.withColumn("r", urls.rule_for(F.col("h"), F.col("p"), RULES).rule).collect()}
    assert got == cases


def test_held_out_urls_are_told_apart(spark):
    # Made-up addresses: shops sell, libraries lend; the rules know only some hosts.
    rng = random.Random(1)
    rows = []
    for i in range(3000):
        good = rng.random() < 0.5
        host = ("com" if good else "net") if i % 2 else "org"
        word = rng.choice(["archive", "library", "journal"] if good else ["casino", "jackpot", "bonus"])
        rows.append((i, f"http://site{rng.randrange(999)}.{host}/{word}/{rng.randrange(99999)}", good))
    judged = urls.judge_urls(spark.createDataFrame(rows, "page_id int, url string, host boolean"), RULES)
    got = {r.id: r for r in judged.collect()}
    assert len(got) == 3000
    free = [(got[i].verdict == "allow") == good for i, _, good in rows if i % 2 == 0]
    assert sum(free) / len(free) > 0.98 and all(got[i].rule is None for i in range(0, 3000, 2))


def test_queries_and_urls_without_scheme_count(spark):
    # Made-up addresses that differ only after the question mark, or have no scheme.
    rows = [(i, f"http://s{i % 7}.{'com' if i % 2 else 'net'}/p?{'topic=books' if i % 2 else 'win=jackpot'}{i}") for i in range(1000)]
    rows += [(1000, "http://s.org/p?topic=books5"), (1001, "http://s.org/p?win=jackpot5"), (1002, "s.org/topic=books"), (1003, "s.org/win=jackpot")]
    got = {r.id: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id int, url string"), RULES).collect()}
    assert [got[i].verdict for i in range(1000, 1004)] == ["allow", "block", "allow", "block"]


def test_all_urls_not_fitted_set_the_cutoff(spark, monkeypatch):
    seen, best = [], urls._best_cutoff
    monkeypatch.setattr(urls, "SAMPLE_URLS", 100)
    monkeypatch.setattr(urls, "_best_cutoff", lambda held_out: seen.append(held_out.count()) or best(held_out))
    rows = [(i, f"http://s.{'com' if i % 2 else 'net'}/{i}") for i in range(2000)] + [(2000, "http://s.com/" + "y" * 3000)]
    urls.judge_urls(spark.createDataFrame(rows, "page_id int, url string"), RULES)
    assert 2001 - 200 < seen[0] < 2001 - 100


def test_odd_pages(spark):
    rows = spark.createDataFrame([(1, None), (None, "http://x.org/"), (2, "http://a.com/" + "y" * 50000), (2, "http://a.com/")],
                                 "page_id int, url string")
    assert sorted(r.verdict for r in urls.judge_urls(rows, RULES).collect()) == ["allow"] * 4
    assert urls.judge_urls(rows.limit(0), RULES).count() == 0
