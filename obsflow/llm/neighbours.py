"""Approximate nearest neighbours by largest inner product, for many queries at once.

Vectors are dealt to lists around centroids.  A query is compared with the lists that promise most;
how many is measured: a few sample queries are compared with all vectors, and the smallest number of
lists that finds the wanted share of their neighbours serves all queries.

Within a list the scan is adaptive in its dimensions.  Queries and vectors are turned by one random
rotation, which spreads every inner product evenly over the dimensions, and are compared one block
of columns after the other.  After each block a test asks whether the partial product still fits the
hypothesis that the whole one reaches the query's floor, the worst neighbour found in its best list;
if not, the vector is abandoned.  Survivors are scored on the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from obsflow.llm.storage import stored
from obsflow.llm.words import tidy

#: Most lists, and most vectors that their centroids are fitted on.
MAX_LISTS, FIT_VECTORS = 4096, 50_000
#: Queries that measure how many lists are needed.
SAMPLE_QUERIES = 200
#: Most vectors that one task holds together, and queries that it compares with them.
GROUP_VECTORS, GROUP_QUERIES = 8192, 8192
#: Blocks of columns, and standard deviations below expectation at which a vector is abandoned.
COLUMN_BLOCKS, DEVIATIONS = 4, 3.0
#: Pairs whose first partial products are held at once.
_PAIRS = 1 << 21


class Index(NamedTuple):
    """Vectors in groups, with what a query needs to find its groups."""

    vectors: DataFrame  # list, group, id, vector
    centroids: np.ndarray
    spread: np.ndarray  # deviation of a list's vectors from its centroid, per dimension
    first: np.ndarray  # place of each list's first vector among all, and their number at the end
    group: int  # vectors in a group


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(id, vector) without null ids and vectors that are null, zero or hold null or non-finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
            .where(F.col("id").isNotNull() & finite.eqNullSafe(True) & F.exists("vector", lambda x: x != 0)))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def build_index(vectors: DataFrame, copies: int) -> Index:
    """Index of a table (id, vector) whose vectors have one length; only ``copies`` rows of equal vectors stay."""
    equal = Window.partitionBy("vector").orderBy("id")
    kept = stored(vectors.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= copies), "vectors")
    n, different = kept.agg(F.count("*"), F.count_if(F.col("copy") == 1)).first()
    if different > 1:
        ready = kept.withColumn("features", array_to_vector(F.col("vector").cast("array<double>")))
        sample = ready.where((F.col("copy") == 1) & (F.pmod(F.xxhash64("id"), F.lit(n)) < FIT_VECTORS))
        model = KMeans(k=max(2, min(MAX_LISTS, round(n**0.5))), initMode="random", maxIter=8, seed=1).fit(sample)
        centroids, placed = np.stack(model.clusterCenters()), model.transform(ready)
    else:  # copies of one vector make one list
        centroids, placed = np.array([kept.first()["vector"]], np.float64), kept.withColumn("prediction", F.lit(0))

    placed = stored(placed.select(F.col("prediction").alias("list"), "id", "vector"), "lists")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    sizes = {r.list: r for r in placed.groupBy("list").agg(F.count("*").alias("n"), F.avg(square).alias("square")).collect()}
    size = np.array([sizes[k].n if k in sizes else 0 for k in range(len(centroids))])
    square = np.array([sizes[k].square if k in sizes else 0 for k in range(len(centroids))])
    spread = np.sqrt(np.maximum(square - (centroids**2).sum(axis=1), 0) / centroids.shape[1])
    first = np.concatenate([[0], np.cumsum(size)])

    # Lists lie one after the other and groups are stretches of equal length, so small lists share a
    # group and a large one is cut into several.
    starts = F.array(*(F.lit(int(x)) for x in first))
    at = F.element_at(starts, F.col("list") + 1)
    place = at + F.pmod(F.xxhash64("id"), F.element_at(starts, F.col("list") + 2) - at)
    group = min(GROUP_VECTORS, max(1024, n // 64))
    return Index(placed.withColumn("group", F.floor(place / group).cast("int")), centroids, spread, first, group)


def _promise(index: Index, queries: np.ndarray) -> np.ndarray:
    """What each list may hold for each query: the inner product of an unusually near vector."""
    length = np.linalg.norm(queries, axis=1, keepdims=True)
    return np.where(np.diff(index.first) > 0, queries @ index.centroids.T + 3 * length * index.spread, -np.inf)


def _best(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` best pairs, ties to smaller ids."""
    order = np.lexsort((ids, -score, query))
    ranked = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


def _scan(vectors: np.ndarray, length: np.ndarray, queries: np.ndarray, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) of rotated rows that may reach the query's floor."""
    width = vectors.shape[1]
    norm = np.maximum(np.linalg.norm(queries, axis=1), 1e-30)
    edges = np.unique(np.linspace(0, width, COLUMN_BLOCKS + 1).astype(int))
    one = other = total = None
    for low, high in zip(edges[:-1], edges[1:]):
        share = np.minimum((queries[:, :high]**2).sum(axis=1) / norm**2, 1)
        # With a whole product at the floor, the partial one has this mean and deviation over all rotations.
        mean, unit = floor * np.where(share > 0, share, 1), np.sqrt(share * (1 - share) / max(width - 1, 1)) * norm
        if one is None:
            part = queries[:, :high] @ vectors[:, :high].T
            free = np.sqrt(np.maximum(length[None]**2 - (floor / norm)[:, None]**2, 0))
            slack = 1e-5 * norm[:, None] * length[None]
            one, other = np.nonzero(part >= mean[:, None] - DEVIATIONS * unit[:, None] * free - slack)
            total = part[one, other]
            continue
        total = total + np.einsum("ij,ij->i", queries[one, low:high], vectors[other, low:high])
        free = np.sqrt(np.maximum(length[other]**2 - (floor / norm)[one]**2, 0))
        keep = total >= mean[one] - DEVIATIONS * unit[one] * free - 1e-5 * norm[one] * length[other]
        one, other, total = one[keep], other[keep], total[keep]
    return one, other


def _search_group(k: int, width: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Best ``k`` vectors of a group for each query sent to it, among the lists that the query names."""
    rotation = np.linalg.qr(np.random.default_rng(7).normal(size=(width, width)))[0]

    def search(group: pa.Table, sought: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(group) and len(sought):
            group = group.sort_by("list")
            smaller = np.argsort(pc.array_sort_indices(group["id"].combine_chunks()).to_numpy())
            vectors, queries = (_matrix(t["vector"]).astype(np.float64) for t in (group, sought))
            turned, asked = (vectors @ rotation).astype(np.float32), (queries @ rotation).astype(np.float32)
            length, floor = np.linalg.norm(vectors, axis=1), sought["floor"].to_numpy()
            lists = sought["lists"].combine_chunks()
            probed, asker = lists.flatten().to_numpy(), np.repeat(np.arange(len(sought)), lists.value_lengths().to_numpy())
            rows = group["list"].to_numpy()
            for number in np.unique(rows):
                low, high = np.searchsorted(rows, [number, number + 1])
                askers = asker[probed == number]
                step = max(1, _PAIRS // (high - low))
                for at in range(0, len(askers), step):
                    some = askers[at:at + step]
                    one, other = _scan(turned[low:high], length[low:high], asked[some], floor[some])
                    one, other = some[one], other + low
                    new = (one, other, np.einsum("ij,ij->i", queries[one], vectors[other]))
                    best = _best(new[0], new[2], smaller[new[1]], k)
                    found = [np.concatenate([old, x[best]]) for old, x in zip(found, new)]
            best = _best(found[0], found[2], smaller[found[1]], k)
            found = [x[best] for x in found]
        return pa.table({"query": sought["id"].take(pa.array(found[0])), "id": group["id"].take(pa.array(found[1])),
                         "score": found[2]})
    return search


def _search(index: Index, queries: DataFrame, k: int, ranks: slice) -> DataFrame:
    """(query, id, score) of the best ``k`` others in each query's lists of the given ranks.

    ``queries`` has the columns id, vector and floor.
    """
    vectors, index = index.vectors, index._replace(vectors=None)

    @tidy
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            chosen = np.argsort(-_promise(index, _matrix(batch.column(1)).astype(np.float64)), axis=1, kind="stable")[:, ranks]
            number = chosen.ravel()
            query = np.repeat(np.arange(len(batch)), chosen.shape[1])
            number, query = (x[np.diff(index.first)[number] > 0] for x in (number, query))
            low, high = index.first[number] // index.group, (index.first[number + 1] - 1) // index.group
            n = high - low + 1
            at = np.repeat(np.arange(len(n)), n)
            group = low[at] + np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n)
            order = np.lexsort((group, query[at]))
            at, group = at[order], group[order]
            new = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (query[at][1:] != query[at][:-1])])[:len(at)])
            lists = pa.ListArray.from_arrays(pa.array(np.append(new, len(at)).astype(np.int32)), pa.array(number[at].astype(np.int32)))
            sent = batch.take(pa.array(query[at][new]))
            yield pa.record_batch([*sent.columns, pa.array(group[new].astype(np.int32)), lists], [*batch.schema.names, "group", "lists"])

    schema = StructType([*queries.schema.fields, StructField("group", IntegerType()), StructField("lists", ArrayType(IntegerType()))])
    sent = stored(queries.mapInArrow(send, schema), "queries")
    # A group that very many queries want is compared with them in several tasks.
    loads = sent.groupBy("group").agg(F.ceil(F.count("*") / GROUP_QUERIES).cast("int").alias("parts"))
    asked = sent.join(loads, "group").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    held = vectors.join(loads, "group").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    id_type = vectors.schema["id"].dataType
    found = StructType([StructField("query", id_type), StructField("id", id_type), StructField("score", DoubleType())])
    return (held.drop("parts").groupBy("group", "part").cogroup(asked.drop("parts").groupBy("group", "part"))
            .applyInArrow(_search_group(k + 1, index.centroids.shape[1]), found).where("query <> id"))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query, with ranks from 1."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def lists_needed(index: Index, queries: DataFrame, k: int, recall: float) -> int:
    """Fewest lists that hold the share ``recall`` of the true neighbours of some sample queries."""
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_QUERIES).toArrow()
    matrix, ids = _matrix(sample["vector"]).astype(np.float64), sample["id"].combine_chunks()

    @tidy
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                score = matrix @ _matrix(batch.column(2)).astype(np.float64).T
                near = np.argsort(-score, axis=1)[:, :k + 1]
                query = np.repeat(np.arange(len(ids)), near.shape[1])
                yield pa.record_batch([ids.take(pa.array(query)), batch.column(1).take(pa.array(near.ravel())),
                                       pa.array(score[query, near.ravel()]), pa.array(query),
                                       batch.column(0).take(pa.array(near.ravel()))], ["query", "id", "score", "row", "list"])

    id_type = index.vectors.schema["id"].dataType
    schema = StructType([StructField("query", id_type), StructField("id", id_type), StructField("score", DoubleType()),
                         StructField("row", LongType()), StructField("list", IntegerType())])
    near = _ranked(index.vectors.select("list", "id", "vector").mapInArrow(compare, schema).where("query <> id"), k).toArrow()
    if not len(near):
        return 1
    rank = np.argsort(np.argsort(-_promise(index, matrix), axis=1, kind="stable"), axis=1)
    wanted = np.sort(rank[near["row"].to_numpy(), near["list"].to_numpy()])
    return int(wanted[int(np.ceil(recall * len(wanted))) - 1]) + 1


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95, vec_id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """(query, rank, id, score) of the ``k`` vectors with the largest inner product with each query, but itself.

    Both tables have an id and an array of numbers.  Scores are exact; of equal ones the smaller id
    comes first.  Rows without an id take no part, nor do vectors that are null, zero, hold null or
    non-finite components, or differ in length from most.  Of queries that repeat an id one is
    searched; a vector that repeats an id is a candidate of its own.  About the share ``recall`` of
    all true neighbours is found.
    """
    given, asked = usable(vectors, vec_id, vector), usable(queries, vec_id, vector)
    size = given.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return given.select(F.col("id").alias("query"), F.lit(1).alias("rank"), "id", F.lit(0.0).alias("score"))
    same = F.size("vector") == size["size"]
    index = build_index(given.where(same), k + 1)
    asked = stored(asked.where(same).dropDuplicates(["id"]).withColumn("floor", F.lit(float("-inf"))), "asked")
    if asked.isEmpty():
        return asked.select(F.col("id").alias("query"), F.lit(1).alias("rank"), "id", F.lit(0.0).alias("score"))
    lists = lists_needed(index, asked, k, recall)
    best = stored(_ranked(_search(index, asked, k, slice(0, 1)), k), "best-list")
    floors = best.where(F.col("rank") == k).select(F.col("query").alias("id"), F.col("score").alias("floor"))
    asked = asked.drop("floor").join(floors, "id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    more = _search(index, asked, k, slice(1, lists))
    return _ranked(best.drop("rank").union(more), k).select("query", "rank", "id", "score")
