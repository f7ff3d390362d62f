"""Audit of how the sources of each language differ in their words, down to the words that tell them apart.

Most terms of a corpus are rare, and their strings are most of what a count of them would move.  So
strings stay where they are for as long as possible: the documents that hold a term are counted by
digests of fixed width, and only for digests that are common enough are texts read again.  Two terms
that share a digest show as different smallest and largest strings there, and are counted apart.
What is computed from then on still knows terms by their digests; the report's few words get their
text at the very end.

A group is a source within a language.  Each gives every common term of its language a smoothed
share, in whole parts of a billion so that sums are exact; two groups differ by the sum of the
absolute differences of their shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.llm.storage import BROADCAST_IDS, stored
from obsflow.llm.words import LETTERS, Words, split_words, text_slices, tidy, word_strings

#: Count added to every term of every group, and the whole that shares are parts of.
PRIOR, WHOLE = 5, 1_000_000_000
#: Shares held at once while groups are compared, some 64 MB with their differences.
_BLOCK = 4_000_000
#: Bytes of text counted together: larger slices leave fewer partial counts.
SLICE_BYTES = 12 << 20


def _codes(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    coded = column.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def _slices(batch: pa.RecordBatch, text: int, bits: int) -> Iterator[tuple[int, int, Words]]:
    """First row, number of rows and words of each slice of a batch, hashes cut to ``bits`` bits."""
    for row, part in text_slices(batch.column(text), SLICE_BYTES):
        words = split_words(part, LETTERS)
        if len(words.doc):
            yield row, len(part), words._replace(hashes=words.hashes >> np.uint64(64 - bits))


def common_digests(docs: DataFrame, min_docs: int, bits: int = 64) -> DataFrame:
    """(lang, digest) of terms that may be in at least ``min_docs`` documents of their language.

    Tasks count for themselves first; what is shuffled has no text.
    """
    @tidy
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, langs = _codes(batch.column(0))
            for row, size, words in _slices(batch, 1, bits):
                digest, term = np.unique(words.hashes, return_inverse=True)
                term, doc = np.divmod(np.unique(term * size + words.doc), size)
                key, n = np.unique(lang[row + doc] * len(digest) + term, return_counts=True)
                of, term = np.divmod(key, len(digest))
                yield pa.record_batch([langs.take(pa.array(of)), pa.array(digest[term].view(np.int64)), pa.array(n)],
                                      ["lang", "digest", "n_docs"])

    return (docs.select("lang", "text").mapInArrow(count, "lang string, digest long, n_docs long").groupBy("lang", "digest")
            .agg(F.sum("n_docs").alias("n_docs")).where(F.col("n_docs") >= min_docs).select("lang", "digest"))


def term_counts(docs: DataFrame, digests: DataFrame, bits: int = 64, sources: bool = True, texts: bool = True) -> DataFrame:
    """(lang, source, digest, term, n, n_docs) of the terms in ``digests``, as counted by single tasks.

    Without ``sources`` the source is empty, without ``texts`` the term is null and terms of equal
    digests count as one; that leaves fewer rows.  Either way, n_docs is null then.
    Up to BROADCAST_IDS digests go to the tasks, which then make no strings of other terms; if there
    are more, the rows of other terms are left out by a join alone.
    """
    wanted = None
    if digests.count() <= BROADCAST_IDS:
        wanted = np.unique(digests.select("digest").toArrow()["digest"].to_numpy())
        digests = F.broadcast(digests)

    @tidy
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, langs = _codes(batch.column(0))
            source, names = _codes(batch.column(1) if sources else pa.array([""] * len(batch)))
            group = lang * len(names) + source
            for row, size, words in _slices(batch, 2, bits):
                if wanted is not None:
                    digest = words.hashes.view(np.int64)
                    kept = np.zeros(len(digest), bool)
                    if len(wanted):
                        kept = wanted[np.minimum(np.searchsorted(wanted, digest), len(wanted) - 1)] == digest
                    words = Words(*(x[kept] for x in words[:4]), words.data)
                if texts:
                    term, terms = _codes(word_strings(words))
                    digest = np.zeros(len(terms), np.uint64)
                    digest[term] = words.hashes
                else:
                    digest, term = np.unique(words.hashes, return_inverse=True)
                    terms = pa.nulls(len(digest), pa.string())
                key = group[row + words.doc] * max(len(terms), 1) + term
                if sources and texts:
                    in_doc = np.unique(key * size + words.doc)
                    n_docs = pa.array(np.unique(in_doc // size, return_counts=True)[1])
                key, n = np.unique(key, return_counts=True)
                if not (sources and texts):
                    n_docs = pa.nulls(len(key), pa.int64())
                of, term = np.divmod(key, max(len(terms), 1))
                yield pa.record_batch([langs.take(pa.array(of // len(names))), names.take(pa.array(of % len(names))),
                                       pa.array(digest[term].view(np.int64)), terms.take(pa.array(term)).cast(pa.string()),
                                       pa.array(n), n_docs],
                                      ["lang", "source", "digest", "term", "n", "n_docs"])

    columns = "lang string, source string, digest long, term string, n long, n_docs long"
    return docs.select("lang", "source", "text").mapInArrow(count, columns).join(digests, ["lang", "digest"], "left_semi")


def common_terms(docs: DataFrame, min_docs: int, bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """Common terms (lang, digest, split, term) and their counts (lang, source, digest, split, n).

    ``docs`` has the columns lang, source and text, none of them null.  Terms are runs of letters A-Z,
    lower-cased, and non-ASCII characters.  ``split`` is empty, but for terms that share their digest
    with another: there it is the term, so that (digest, split) stands for one term in any case.
    """
    key = ["lang", "digest"]
    often = stored(common_digests(docs, min_docs, bits), "digests")
    texts = stored(term_counts(docs, often, bits, sources=False).groupBy(*key)
                   .agg(F.min("term").alias("term"), F.max("term").alias("last")), "texts")
    alone, shared = texts.where("term = last").select(*key, "term"), texts.where("term < last").select(*key)
    terms = alone.select(*key, F.lit("").alias("split"), "term")
    counts = (term_counts(docs, alone.select(*key), bits, texts=False).groupBy("source", *key).agg(F.sum("n").alias("n"))
              .select("lang", "source", "digest", F.lit("").alias("split"), "n"))
    if not shared.isEmpty():
        apart = stored(term_counts(docs, shared, bits).groupBy("source", "term", *key)
                       .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")), "split-counts")
        split = apart.groupBy("term", *key).agg(F.sum("n_docs").alias("n_docs")).where(F.col("n_docs") >= min_docs)
        terms = terms.union(split.select(*key, F.col("term").alias("split"), "term"))
        counts = counts.union(apart.join(split, ["term", *key], "left_semi").select("lang", "source", "digest", "term", "n"))
    return stored(terms, "terms"), stored(counts, "common-counts")


def _share(n: str, total: str) -> Column:
    """One more than the whole parts of a billion that a term has; decimals hold any count."""
    return F.expr(f"1 + (cast({n} + {PRIOR} as decimal(20, 0)) * {WHOLE} div {total})")


def _group_differences(rows: DataFrame) -> DataFrame:
    """(lang, a, b, value): differences of all groups a < b of a language, summed over each task's terms.

    Each row is a term: its language, the shares of all groups without it, and the places and shares
    of those that have it.
    """
    @tidy
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, langs = _codes(batch.column(0))
            for k in range(len(langs)):
                rows_of = np.flatnonzero(lang == k)
                width = len(batch.column(1)[int(rows_of[0])])
                step = max(1, _BLOCK // width)
                total = np.zeros((width, width), np.int64)
                for at in range(0, len(rows_of), step):
                    some = batch.take(pa.array(rows_of[at:at + step]))
                    share = some.column(1).flatten().to_numpy().reshape(len(some), width).copy()
                    place = some.column(2)
                    term = np.repeat(np.arange(len(some)), place.value_lengths().to_numpy())
                    share[term, place.flatten().to_numpy()] = some.column(3).flatten().to_numpy()
                    share = np.ascontiguousarray(share.T)
                    for a in range(width - 1):
                        total[a, a + 1:] += np.abs(share[a + 1:] - share[a]).sum(axis=1)
                a, b = np.triu_indices(width, 1)
                yield pa.record_batch([pa.array([langs[k].as_py()] * len(a), pa.string()), pa.array(a), pa.array(b),
                                       pa.array(total[a, b])], ["lang", "a", "b", "value"])

    return (rows.select("lang", "absent", "places", "shares").mapInArrow(compare, "lang string, a long, b long, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))


def audit_sources(docs: DataFrame, min_docs: int = 30, top: int = 50, digest_bits: int = 64) -> DataFrame:
    """(lang, source, part, item, value, rank) for every group of ``docs`` (lang, source, text).

    Part ``pair`` ranks all other sources of the language by their difference; part ``term`` ranks the
    ``top`` terms that the group uses more than its language does, by how much.  A language's terms
    are those in at least ``min_docs`` of its documents.  Null texts, languages and sources are read as
    empty ones; groups without terms differ as their smoothed shares do, and by 0 in a language
    without common terms.  Rows that repeat count each time.
    """
    docs = docs.select(*(F.coalesce(x, F.lit("")).alias(x) for x in ("lang", "source", "text")))
    terms, counts = common_terms(docs, min_docs, digest_bits)
    key = ["lang", "digest", "split"]

    # One row per group and per language; the report has a row for each pair of groups, so they are few.
    sizes = terms.groupBy("lang").agg(F.count("*").alias("v"))
    found = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = (docs.select("lang", "source").distinct().join(found, ["lang", "source"], "left").join(sizes, "lang", "left")
              .withColumn("total", F.expr(f"coalesce(n, 0) + {PRIOR} * coalesce(v, 0)"))
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1))
    groups = stored(groups.select("lang", "source", F.col("place").cast("long"), "total", "v", F.coalesce("n", F.lit(0)).alias("n")), "groups")
    absent = groups.where("v > 0").groupBy("lang").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", _share("0", "total").alias("share")))),
                    lambda g: g.share).alias("absent"),
        F.expr(f"sum(n) + {PRIOR} * first(v)").alias("lang_total"))
    if groups.count() <= BROADCAST_IDS:
        groups, absent = F.broadcast(groups), F.broadcast(absent)

    shares = counts.join(groups.drop("n", "v"), ["lang", "source"]).withColumn("share", _share("n", "total"))
    rows = stored(shares.groupBy(*key).agg(F.sum("n").alias("n"), F.collect_list(F.struct("place", "share")).alias("found"))
                  .join(absent, "lang").withColumn("expected", _share("n", "lang_total"))
                  .select(*key, "expected", F.col("found.place").alias("places"), F.col("found.share").alias("shares")),
                  "shares")

    one, other = (groups.select("lang", F.col("source").alias(s), F.col("place").alias(p)) for s, p in (("source", "a"), ("item", "b")))
    apart = _group_differences(rows.join(absent.drop("lang_total"), "lang"))
    apart = apart.union(apart.select("lang", "b", "a", "value"))
    pairs = (one.join(other, "lang").where("a <> b").join(apart, ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(ranked))

    # Ranks by value alone keep all ties, so texts are joined to little more than what is returned.
    above = (rows.select(*key, "expected", F.explode(F.arrays_zip("places", "shares")).alias("at"))
             .select(*key, F.col("at.places").alias("place"), (F.col("at.shares") - F.col("expected")).alias("value")).where("value > 0")
             .withColumn("best", F.rank().over(Window.partitionBy("lang", "place").orderBy(F.desc("value"))))
             .where(F.col("best") <= top))
    telling = (above.join(terms, key).join(groups.select("lang", "place", "source"), ["lang", "place"])
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
               .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top))
    return pairs.union(telling)
