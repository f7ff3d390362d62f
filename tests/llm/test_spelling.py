import random
import re
from collections import Counter

import pytest

from obsflow.llm import spelling

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:k] + b[k + 1:] for k in range(len(b)))


def brute_variants(texts):
    """The same table from all pairs of words."""
    n = Counter(w.translate(LOWER) for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or "") if len(w) >= 7)
    n = {w: count for w, count in n.items() if count >= 2}
    near = {w: [o for o in n if one_edit(w, o)] for w in n}
    form = {w: min(near[w], key=lambda o: (-n[o], o), default=None) for w in n}
    form = {w: f if f and n[f] >= 10 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return sorted(((w, form[w], root(w), n[w], len(near[w]), form[w] and n[form[w]]) for w in n), key=str)


@pytest.mark.parametrize("part", [4000, 5], ids=["whole", "in parts"])
def test_variants_equal_all_pairs(spark, part):
    rng = random.Random(9)
    texts = [None, "", "short words only", "z" * 70_000, "z" * 69_999 + " " + "z" * 70_000, "z" * 69_999]
    for base in ("stationary", "stationery", "Überblick", "aaaaaaa", "oceanographic", "abababab", "commonword"):
        texts.append(f"{base} " * 250)
        for _ in range(60):  # mistyped once or twice, in letters that often repeat
            word = base
            for _ in range(rng.choice((1, 1, 2))):
                k = rng.randrange(len(word) + 1)
                word = word[:k] + rng.choice(("", "a", "é", word[:1])) + word[k + rng.choice((0, 1)):]
            texts.append(f"{word}, {word}! " * rng.choice((1, 1, 12)))
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = spelling.group_variants(docs, part=part)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect()), key=str) == brute_variants(texts)


def test_chains_end_at_their_root(spark):
    # Each word is ten times as frequent as the one before and one edit away from it.
    text = "\n".join(f"{word} " * count for word, count in
                     (("harbourxyz", 2), ("harbourxy", 20), ("harbourx", 200), ("harbour", 2000)))
    found = {r.word: (r.form, r.root) for r in spelling.group_variants(spark.createDataFrame([(text,)], "text string")).collect()}
    assert found == {"harbourxyz": ("harbourxy", "harbour"), "harbourxy": ("harbourx", "harbour"),
                     "harbourx": ("harbour", "harbour"), "harbour": (None, "harbour")}


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([(None,)], "text string")).count() == 0
    assert spelling.group_variants(spark.createDataFrame([], "text string")).count() == 0
