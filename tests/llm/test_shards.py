from collections import Counter, defaultdict

from obsflow.llm.shards import assign_shards


def test_groups_stay_together_and_shards_are_even(spark):
    texts = [f"text {i} " + "é " * (i * 7919 % 300) for i in range(3000)]
    rows = [(i, texts[i % 1500 if i < 2500 else i]) for i in range(3000)] + [(None, None), (5, ""), (5, "")]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    size, slots = Counter(), defaultdict(list)
    for r in got:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(got) == 3003 and sum(size.values()) == sum(len((t or "").encode()) + 1 for _, t in rows)
    assert max(size.values()) < 1.01 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    shard = {r.row.doc_id: r.shard for r in got if r.row.doc_id is not None}
    assert all(shard[i] == shard[i + 1500] for i in range(1000) if i != 5)


def test_a_group_larger_than_a_shard_is_split(spark):
    rows = [(i, "same text") for i in range(4000)] + [(i, f"other text number {i}") for i in range(4000, 8000)]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    counts = Counter(r.shard for r in got)
    assert len(counts) == 8 and max(counts.values()) < 1.1 * min(counts.values())
    assert len({(r.shard, r.slot) for r in got}) == 8000


def test_no_documents(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string"), 8).count() == 0
