"""Near-duplicate documents by one-permutation MinHash, star-shaped candidate edges and exact checks.

1. One task-local pass hashes each text's set of word shingles once.  The hash range is cut into
   bins; each bin's smallest hash is that bin's signature value, and empty bins borrow the value of
   the first filled bin on their own fixed random route, so two sets agree in a bin with probability
   equal to their Jaccard similarity however few shingles they have.
2. Texts with equal sets share a fingerprint and are linked to the smallest id among them.
3. Signature values form bands; texts that share a band meet in a bucket, where each is paired with
   one head only, so the number of pairs grows with the number of texts and not with its square.
4. Pairs are checked on their full shingle sets, and links are joined into components.  Buckets whose
   members still lie in several components elect new heads until every pair across components has
   been checked, so no link is lost to the choice of heads.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from obsflow.llm.graph import connected_components
from obsflow.llm.storage import select_ids, stored
from obsflow.llm.words import SPACED, join_hashes, mix, split_words, text_slices, tidy

#: Two texts of similarity 0.8 share no band with probability (1 - 0.8 ** 4) ** 32 = 5e-8.
BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
_EDGES = (np.arange(BINS + 1, dtype=np.float64) * (2.0**64 / BINS))[:BINS].astype(np.uint64)
#: For each bin, all bins in the order in which it looks for a value to borrow.
_ROUTES = np.argsort(np.random.RandomState(7).rand(BINS, BINS), axis=1)
_ROUTES = np.concatenate([np.arange(BINS)[:, None], _ROUTES], axis=1)


def shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; shorter texts have one shingle, empty ones none."""
    words = split_words(texts, SPACED)
    counts = np.bincount(words.doc, minlength=len(texts))
    first = np.concatenate([[0], np.cumsum(counts)])
    run = words.hashes
    for k in range(1, width):
        run = join_hashes(run[:-1], words.hashes[k:])
    for d, n in enumerate(counts):
        a = first[d]
        if n >= width:
            yield np.unique(run[a:a + n - width + 1])
        elif n:
            h = words.hashes[a:a + 1]
            for k in range(1, n):
                h = join_hashes(h, words.hashes[a + k:a + k + 1])
            yield mix(h + np.uint64(n))
        else:
            yield run[:0]


def band_keys(distinct: np.ndarray) -> np.ndarray:
    """Band keys of one non-empty sorted shingle set."""
    at = np.searchsorted(distinct, _EDGES)
    filled = np.diff(at, append=len(distinct)) > 0
    value = distinct[np.minimum(at, len(distinct) - 1)]
    if not filled.all():
        donor = filled[_ROUTES].argmax(axis=1)
        value = value[_ROUTES[np.arange(BINS), donor]]
    rows = value.reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        key = join_hashes(key, rows[:, k])
    return key


def signatures(docs: DataFrame, doc_id: str, text: str, width: int) -> DataFrame:
    """id, n_shingles, same (fingerprint of the set) and bands (none for an empty set) of each row."""
    @tidy
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in text_slices(batch.column(1)):
                sizes, same, keys = [], [], []
                for s in shingles(part, width):
                    sizes.append(len(s))
                    same.append(hashlib.blake2b(s, digest_size=16).digest())
                    keys.append(band_keys(s) if len(s) else s)
                ends = np.cumsum([0] + [len(k) for k in keys]).astype(np.int32)
                bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys).view(np.int64)))
                yield pa.record_batch([batch.column(0).slice(row, len(part)), pa.array(sizes, pa.int64()),
                                       pa.array(same, pa.binary()), bands], ["id", "n_shingles", "same", "bands"])

    schema = StructType([StructField("id", docs.schema[doc_id].dataType), StructField("n_shingles", LongType()),
                         StructField("same", BinaryType()), StructField("bands", ArrayType(LongType()))])
    return docs.select(doc_id, text).mapInArrow(sign, schema)


def shingle_sets(docs: DataFrame, doc_id: str, text: str, width: int) -> DataFrame:
    """id and full set of shingle hashes of each row."""
    @tidy
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in text_slices(batch.column(1)):
                found = list(shingles(part, width))
                ends = np.cumsum([0] + [len(s) for s in found]).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).view(np.int64)))
                yield pa.record_batch([batch.column(0).slice(row, len(part)), column], ["id", "shingles"])

    schema = StructType([StructField("id", docs.schema[doc_id].dataType), StructField("shingles", ArrayType(LongType()))])
    return docs.select(doc_id, text).mapInArrow(sets, schema)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach ``percent`` similarity."""
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b"))


def _links_in_block(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links between the strays and the members of one block, from counts of shared shingles."""
    def find(block: pa.Table) -> pa.Table:
        ids, component = block["id"].combine_chunks(), block["component"].to_numpy()
        sets = block["shingles"].combine_chunks()
        stray = block["stray"].to_numpy()
        size = np.diff(sets.offsets.to_numpy())
        token, owner = sets.flatten().to_numpy(), np.repeat(np.arange(len(ids)), size)
        known = ~stray[owner]
        order = np.argsort(token[known], kind="stable")
        listed, holder = token[known][order], owner[known][order]
        a, b = [], []
        for s in np.flatnonzero(stray):
            own = sets[int(s)].values.to_numpy()
            low, high = np.searchsorted(listed, own), np.searchsorted(listed, own, side="right")
            hits = high - low
            at = np.repeat(low - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
            shared = np.bincount(holder[at], minlength=len(ids))
            like = (100 * shared >= percent * (size + size[s] - shared)) & ~stray & (component != component[s])
            other = np.flatnonzero(like)
            a.append(np.full(len(other), s))
            b.append(other)
        a, b = (np.concatenate(x) if x else np.zeros(0, int) for x in (a, b))
        return pa.table({"a": ids.take(pa.array(a)), "b": ids.take(pa.array(b))})
    return find


def _links_of_strays(members: DataFrame, sets: DataFrame, components: DataFrame, percent: int, block: int) -> DataFrame:
    """Links that the heads could not show, among documents with a common head but several components.

    In each head's group the largest component is settled; documents of all others, the strays, are
    compared with the whole group.  Only neighbouring size classes can be similar enough, and both
    sides are dealt to blocks of about ``block`` documents, so no task holds a whole group.
    """
    ratio = 100 / percent
    placed = (members.join(components, members.id == components.id, "left")
              .select("head", members.id, F.coalesce("component", members.id).alias("component"),
                      F.floor(F.log("n_shingles") / np.log(ratio)).alias("class")))
    main = (placed.groupBy("head", "component").agg(F.count("*").alias("n")).groupBy("head")
            .agg(F.max(F.struct("n", "component")).getField("component").alias("main"), F.count("*").alias("parts"))
            .where("parts > 1").select("head", "main"))
    # Every pair with the head itself has been checked already.
    open_groups = placed.join(main, "head").where("id <> head").withColumn("stray", F.col("component") != F.col("main"))
    open_groups = stored(open_groups.drop("main"), "groups")
    strays = open_groups.where("stray").withColumn("class", F.explode(F.array(*(F.col("class") + k for k in (-1, 0, 1)))))
    blocks = (open_groups.withColumn("stray", F.lit(False)).union(strays).groupBy("head", "class")
              .agg(F.ceil(F.count_if(~F.col("stray")) / block).cast("int").alias("rows"),
                   F.ceil(F.count_if("stray") / block).cast("int").alias("columns"))
              .where("rows > 0 and columns > 0"))
    at = F.xxhash64("id")
    everyone = (open_groups.withColumn("stray", F.lit(False)).join(blocks, ["head", "class"])
                .withColumns({"row": F.pmod(at, "rows"), "column": F.explode(F.expr("sequence(0L, columns - 1L)"))}))
    sought = (strays.join(blocks, ["head", "class"])
              .withColumns({"column": F.pmod(at, "columns"), "row": F.explode(F.expr("sequence(0L, rows - 1L)"))}))
    key = ["head", "class", "row", "column"]
    dealt = everyone.select(*key, "id", "component", "stray").union(sought.select(*key, "id", "component", "stray"))
    id_type = members.schema["id"].dataType
    return (dealt.join(sets, "id").groupBy(*key)
            .applyInArrow(_links_in_block(percent), StructType([StructField("a", id_type), StructField("b", id_type)])))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80,
                    block: int = 500) -> DataFrame:
    """One row per row of ``docs``: id, n_shingles, component_id (smallest id reachable) and kept.

    Links join documents whose sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100.  Null and empty texts link with nothing.  Rows that repeat an id are one
    document; a row without an id is kept and belongs to no component.
    """
    signed = stored(signatures(docs, doc_id, text, width), "signatures")
    filled = signed.where("n_shingles > 0 and id is not null")
    copies = stored(filled.groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                    .where("n > 1").select("same", "first"), "copies")
    single = (filled.join(copies, "same", "left").where("first is null or first = id")
              .select("id", "n_shingles", F.explode("bands").alias("band")))
    heads = single.groupBy("band").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last")
    members = stored(single.join(heads, "band").select("head", "id", "n_shingles").distinct(), "members")
    met = select_ids(docs.select(doc_id, text), doc_id, members.select("id"))
    sets = stored(shingle_sets(met, doc_id, text, width).distinct(), "sets")
    links = stored(_confirmed(members.where("id <> head").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct(),
                              sets, percent), "confirmed")
    more = stored(_links_of_strays(members, sets, stored(connected_components(links), "components"), percent, block), "strays")
    found = connected_components(links.union(more))
    first = F.coalesce("first", signed.id)
    return (signed.join(copies, "same", "left").withColumn("first", first)
            .join(found.withColumnRenamed("id", "member"), F.col("first") == F.col("member"), "left")
            .select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "first"))
                    .otherwise(F.col("id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents whose component holds a smaller id."""
    gone = stored(near_duplicates(docs, doc_id, **options).where("not kept").select("id"), "copies")
    return select_ids(docs, doc_id, gone, keep=False)
