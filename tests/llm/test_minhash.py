import random

from pyspark.sql import functions as F

from obsflow.llm import minhash
from obsflow.llm.graph import connected_components


def brute_components(rows, width, percent):
    """Smallest id reachable over exact links of all pairs."""
    sets = {}
    for i, text in rows:
        words = [w.lower() for w in (text or "").encode().split()]
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_components_equal_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(400)]
    rows = []
    for size in (3, 6, 12, 40, 120):
        for _ in range(3):
            base = rng.choices(vocabulary, k=size)
            for _ in range(22):  # families whose members differ in up to a tenth of their words
                copy = [rng.choice(vocabulary) if rng.random() < rng.choice((0, 0.02, 0.06, 0.1)) else w for w in base]
                rows.append((rng.randrange(10**9), " ".join(copy).upper() if rng.random() < 0.2 else "\n".join(copy)))
    passage = rng.choices(vocabulary, k=60)  # shared by texts that are not copies of each other
    rows += [(rng.randrange(10**9), " ".join(passage + rng.choices(vocabulary, k=rng.randrange(5, 60)))) for _ in range(60)]
    rows += [(1, None), (2, ""), (3, " \t"), (4, "one"), (5, "ONE"), (6, "two"), (7, "É"), (8, "é")]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=2, block=7)
    want = brute_components(rows, 2, 80)
    assert {r.id: (r.n_shingles, r.component_id) for r in got.collect()} == want


def test_odd_rows(spark):
    long = " ".join(f"x{i}" for i in range(50))
    docs = spark.createDataFrame([(1, long, "a"), (1, long, "a"), (2, long + " end", None), (None, long, "b"), (3, None, "c")],
                                 "doc_id long, text string, id string")
    left = minhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["1", "1", "3", "None"]
    assert minhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, k) for k in range(300, 340)] + [(5, 5), (340, 339)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long").select(
        F.col("a"), F.col("b"))).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {k: 7 for k in [7, *range(300, 341)]}
