import math
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException

from obsflow.llm import language_model as lm


def brute_scores(train, texts):
    """The same model from plain dictionaries."""
    def tokens(text):
        return [w.decode() for w in (text or "").encode().lower().split()] + ["</s>"]

    pairs = Counter(p for t in train for p in zip(["<s>"] + tokens(t), tokens(t)))
    before, word, contexts = Counter(), Counter(), Counter()
    for (u, w), n in pairs.items():
        before[u] += n
        word[w] += n
        contexts[w] += 1
    by = [tuple(sum(x == k for x in c.values()) for k in (1, 2, 3, 4)) for c in (contexts, pairs)]
    low, high = (lm._discounts(b) for b in by)
    spared = sum(low[min(c, 3)] for c in contexts.values()) / len(pairs)

    def p(u, w):
        base = spared / (len(word) + 1) + (contexts[w] - low[min(contexts[w], 3)]) / len(pairs)
        if not before[u]:
            return base
        rest = sum(high[min(n, 3)] for (x, _), n in pairs.items() if x == u) / before[u]
        n = pairs[u, w]
        return (n - high[min(n, 3)]) / before[u] + rest * base
    out = [sum(math.log10(p(u, w)) for u, w in zip(["<s>"] + tokens(t), tokens(t))) for t in texts]
    vocabulary = [*word, "never seen"]
    assert abs(sum(p("a1", w) for w in vocabulary) - 1) < 1e-9 and abs(sum(p("unseen", w) for w in vocabulary) - 1) < 1e-9
    return out, sum(word.values()), word


def test_scores_equal_direct_computation(spark, monkeypatch):
    monkeypatch.setattr(lm, "PART_BYTES", 2000)
    rng = random.Random(2)
    words = [f"a{i}" for i in range(60)] + ["É", "x" * 5000]
    weights = [1 / (i + 1) for i in range(62)]
    texts = [" ".join(rng.choices(words, weights, k=rng.randrange(0, 40))) for _ in range(300)]
    odd = [None, "", " \n", "A1 A1", "zzz a1 yyy", "é"]
    table = spark.createDataFrame(list(enumerate(texts + odd)), "doc_id int, text string")
    model = lm.train(table.where("doc_id < 250"))
    want, total, word = brute_scores(texts[:250], texts + odd)
    got = {r.id: r for r in lm.score(table, model).collect()}
    assert model.tokens == total and model.words == len(word) and len(got) == 306 and len(model.frequent)
    assert np.allclose([got[i].score for i in range(306)], want, rtol=1e-9)
    assert got[300].n_tokens == 1 and got[304].n_known == 2
    assert math.isclose(got[300].unigram_score, math.log10((word["</s>"] + 0.1) / (total + 0.1 * (len(word) + 1))))


def test_frequent_word_is_spread_over_parts(spark, monkeypatch):
    monkeypatch.setattr(lm, "PART_BYTES", 2000)
    texts = [" ".join(f"the w{i * 50 + k}" for k in range(50)) for i in range(100)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    model = lm.train(table)
    sizes = [len(np.load(path)) for path in Path(model.folder).glob("pairs-*-key.npy")]
    assert sum(sizes) == model.pairs and max(sizes) < model.pairs / 8
    want, _, _ = brute_scores(texts, texts[:3])
    got = {r.id: r.score for r in lm.score(table, model).collect()}
    assert np.allclose([got[i] for i in range(3)], want, rtol=1e-9)


def test_reading_many_parts_keeps_no_file_open(spark, monkeypatch):
    monkeypatch.setattr(lm, "PART_BYTES", 200)
    table = spark.createDataFrame([(i, f"w{i} v{i} u{i} common") for i in range(300)], "doc_id int, text string")
    model = lm.train(table)
    words = lm._Table(model, "words", ("n", "contexts"))
    keys = np.concatenate([np.load(path) for path in Path(model.folder).glob("words-*-key.npy")])
    before = len(os.listdir("/proc/self/fd"))
    n, _ = words.find(keys, keys)
    assert n.min() > 0 and n.sum() == model.tokens and len(words.parts) > 20
    assert len(os.listdir("/proc/self/fd")) < before + 20


def test_no_training_texts(spark):
    table = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id int, text string")
    model = lm.train(table.limit(0))
    assert [r.n_known for r in lm.score(table, model).collect()] == [0, 0, 0]
    assert lm.score(table.limit(0), model).count() == 0


def test_lost_file_is_an_error(spark):
    table = spark.createDataFrame([(1, "a b c"), (2, "b c d")], "doc_id int, text string")
    model = lm.train(table)
    lost = next(Path(model.folder).glob("pairs-*-key.npy"))
    lost.rename(f"{lost}.away")
    with pytest.raises(PythonException, match="No such file"):
        lm.score(table, model).collect()
    with pytest.raises(RuntimeError, match="shared"):
        lm._written(model.folder, pairs=model.pairs)
