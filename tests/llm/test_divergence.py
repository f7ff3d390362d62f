import random
import re
from collections import Counter, defaultdict

import pytest

from obsflow.llm import divergence, jobs

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "source string, text string, lang string, rank int"


def brute_audit(rows, min_docs, top):
    """The same report from whole dictionaries of strings."""
    found, holders = defaultdict(Counter), defaultdict(Counter)
    for source, text, lang in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        found[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    report = []
    for lang in {lang for lang, _ in found}:
        kept = [t for t, n in holders[lang].items() if n >= min_docs]
        sources = [s for of, s in found if of == lang]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}
        usual = shares(sum((found[lang, s] for s in sources), Counter()))
        share = {s: shares(found[lang, s]) for s in sources}
        for s in sources:
            pairs = [(o, sum(abs(share[s][t] - share[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, share[s][t] - usual[t]) for t in kept if found[lang, s][t] and share[s][t] > usual[t]]
            for part, items, last in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda item: (-item[1], item[0].encode()))
                report += [(lang, s, part, item, value, k + 1) for k, (item, value) in enumerate(items[:last])]
    return sorted(report)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    common = ["Wind", "wave", "été", "日本", "x"] + [f"t{chr(97 + k)}" for k in range(20)]
    rows = [(source, rng.choice((" ", "7", "_")).join(rng.choices(common, k=rng.randrange(40))), lang)
            for lang in ("en", "fr", None) for source in ("a", "b", "ç", "hot", "hot", "hot", None) for _ in range(12)]
    # Copies, texts without terms, and a group and a language that have nothing else.
    return rows + [rows[0]] * 3 + [("a", None, "en"), ("none", "", "en"), ("hot", "word " * 60_000, "en"),
                                   ("a", "12 _", "xx"), ("b", None, "xx")]


@pytest.mark.parametrize("bits", [64, 2], ids=["wide digests", "colliding digests"])
@pytest.mark.parametrize("sent", [2_000_000, 0], ids=["digests sent", "digests joined"])
def test_audit_equals_counts_of_strings(spark, rows, bits, sent, monkeypatch):
    monkeypatch.setattr(divergence, "BROADCAST_IDS", sent)
    docs = spark.createDataFrame([(*row, 0) for row in rows], SCHEMA)
    got = divergence.audit_sources(docs, min_docs=8, top=4, digest_bits=bits)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == brute_audit(rows, 8, 4)


def test_audit_of_nothing(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_audit_of_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("source", "text", "lang")
    assert sorted(map(tuple, jobs.source_divergence(spark, sf001).collect())) == brute_audit(docs.collect(), 30, 50)
