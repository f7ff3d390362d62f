import random
import re

from obsflow.llm import jobs, phrases
from obsflow.llm.storage import stored

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, window):
    out = {}
    for d, text in docs:
        own, hit, found = words(text), set(), set()
        for i, other in items:
            w = words(other)
            n = min(window, len(w))
            for k in range(len(w) - n + 1) if n else ():
                for p in range(len(own) - n + 1):
                    if own[p:p + n] == w[k:k + n]:
                        hit |= set(range(p, p + n))
                        found.add(i)
        out[d] = (len(own), hit, found)
    return out


def random_tables():
    rng = random.Random(3)
    vocabulary = ["the", "of", "É", "x1", "Straße", "ab", "b"]
    docs = [(d, rng.choice(" ,-\n").join(rng.choices(vocabulary, k=rng.randrange(0, 60)))) for d in range(300)]
    items = [(i, "_".join(rng.choices(vocabulary, k=rng.randrange(0, 12)))) for i in range(40)]
    return docs + [(900, None), (901, ""), (902, "THE--OF")], items + [(77, None), (78, "..."), (79, "the of")]


def check(spark, docs, items):
    index = stored(phrases.build_index(spark.createDataFrame(docs, "doc_id long, text string")), "index")
    got = phrases.find_phrases(index, spark.createDataFrame(items, "item_id long, text string"), window=5).collect()
    want = brute(docs, items, 5)
    assert len(got) == len(docs)
    for r in got:
        hit = {p for m in r.matches for p in range(m.start, m.end)}
        assert (r.n_words, hit, {m.item_id for m in r.matches}) == want[r.id], r


def test_matches_equal_direct_search(spark):
    check(spark, *random_tables())


def test_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 150)
    check(spark, *random_tables())


def test_near_matches(spark):
    docs = spark.createDataFrame([(1, "a q c b z d"), (2, "a b c d"), (3, "a b c " + "x " * 9 + "d")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "a b c d")], "item_id string, text string")
    got = {r.id: [(m.start, m.end, m.exact) for m in r.matches]
           for r in phrases.find_phrases(phrases.build_index(docs), items, near=5).collect()}
    assert got == {1: [(0, 6, False)], 2: [(0, 4, True), (0, 4, False)], 3: []}


def test_near_matches_stay_within_their_document(spark):
    docs = spark.createDataFrame([(1, "d z z z a b c"), (2, "d x"), (3, "a b c")], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([("i", "a b c d")], "item_id string, text string")
    found = phrases.find_phrases(phrases.build_index(docs), items, near=5).collect()
    assert {r.id: [(m.start, m.end, m.exact) for m in r.matches] for r in found} == {1: [(0, 7, False)], 2: [], 3: []}


def test_overlap_lists_near_phrases_but_counts_exact_ones(spark, tmp_path):
    item = "one two three four five six seven eight nine ten"
    docs = [(1, item), (2, item.replace("five", "five or")), (3, "one two three")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {r.doc_id: r for r in jobs.benchmark_overlap(spark, str(tmp_path)).collect()}
    assert [(got[k].n_hit, got[k].n_items, got[k].contaminated) for k in (1, 2, 3)] == [(10, 1, True), (0, 0, False), (0, 0, False)]
    assert [[m.exact for m in got[k].matches] for k in (1, 2, 3)] == [[True, False], [False], []]


def test_dropping_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, "one two three four", "x"), (2, "clean", "y"), (2, "clean", "y"), (None, None, None)],
                                 "doc_id long, text string, segment string")
    items = spark.createDataFrame([(5, "two THREE", "z"), (None, "clean", "z")], "item_id long, text string, id string")
    left = phrases.drop_contaminated(docs, items)
    assert left.columns == docs.columns and sorted(str(r.doc_id) for r in left.collect()) == ["2", "2", "None"]
    assert phrases.drop_contaminated(docs.limit(0), items).count() == 0
    assert phrases.drop_contaminated(docs, items.limit(0)).count() == 4
