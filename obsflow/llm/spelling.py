"""Spelling variants in the vocabulary of a corpus: words one edit apart, and the common form of rare ones.

Two words are near when one inserted, deleted or replaced code point turns one into the other: then
what they share at the start and at the end covers all but one code point of the longer one.  Words
are compared in dense tiles: two blocks of words become padded matrices of code points, whose
comparison gives the common beginnings and, on reversed words, the common ends of all their pairs.

An edit leaves the first or the second half of the shorter word alone, so only words that share a
half, the stem, are compared.  The words of a very common stem are cut into parts, and each pair of
parts is a block of its own, so no task holds all of them.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.storage import stored

#: Letters of a word: ASCII and the accented letters of western Europe.
LETTERS = "A-Za-zÀ-ÿ"
#: Words compared with each other in one step, and code points compared at once.
TILE, TILE_POINTS = 64, 1 << 20
#: Words that one call compares, on average, and words of one stem that stay together.
BUNDLE, PART = 20_000, 4_000


def count_words(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n) of all words of at least ``min_length`` letters that occur ``min_count`` times or more.

    Words are runs of LETTERS with A-Z lower-cased.  Null and empty texts have none.
    """
    # Leftmost longest matches begin where a run of letters begins, so they are whole runs.
    long_runs = F.regexp_extract_all(text, F.lit(f"([{LETTERS}]{{{min_length},}})"), 1)
    words = docs.select(F.explode(long_runs).alias("word"))
    lowered = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return (words.groupBy("word").agg(F.count("*").alias("n")).groupBy(lowered.alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def _points(words: list[str], width: int, pad: int) -> np.ndarray:
    """One row of code points per word, padded to ``width`` columns."""
    points = np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)
    if pad:
        points[points == 0] = pad
    return points


def _shared(left: list[str], right: list[str], width: int) -> np.ndarray:
    """Length of the common beginning of every pair of words, each shorter than ``width``."""
    # The paddings differ, so the first difference comes at the end of the shorter word at the latest.
    return (_points(left, width, 0)[:, None] == _points(right, width, 0x110000)[None]).argmin(axis=2)


def _near_in_bundle(bundle: pa.Table) -> pa.Table:
    """Ordered pairs of near words within the blocks of a bundle."""
    bundle = bundle.sort_by([("shorter", "ascending"), ("block", "ascending")])
    words = bundle["word"].to_pylist()
    back = [w[::-1] for w in words]
    size = np.array([len(w) for w in words])
    block, shorter, part = (bundle[x].to_numpy() for x in ("block", "shorter", "part"))
    ending, mixed = (bundle[x].to_numpy(zero_copy_only=False) for x in ("ending", "mixed"))
    place = np.cumsum(np.concatenate([[0], (block[1:] != block[:-1]) | (shorter[1:] != shorter[:-1])]))
    last = np.searchsorted(place, place, side="right")
    one, other = [], []
    at = 0
    while at < len(words):
        # Rows are sorted by length, so the last row of the last block tells how wide a tile can be.
        width = int(size[at:last[min(at + TILE, len(words)) - 1]].max()) + 1
        side = int(max(1, min(TILE, (TILE_POINTS // width) ** 0.5)))
        rows = slice(at, min(at + side, len(words)))
        for to in range(at, int(last[rows.stop - 1]), side):
            columns = slice(to, min(to + side, int(last[rows.stop - 1])))
            start = _shared(words[rows], words[columns], width)
            end = _shared(back[rows], back[columns], width)
            a, b = size[rows, None], size[None, columns]
            least, half = np.minimum(a, b), shorter[rows, None] // 2
            near = ((start + end >= np.maximum(a, b) - 1) & (np.abs(a - b) <= 1) & (least == shorter[rows, None])
                    & (place[rows, None] == place[None, columns])
                    # Pairs that share both halves belong to the first one.
                    & np.where(ending[rows, None], (start < half) & (end >= half), start >= half)
                    & (~mixed[rows, None] | (part[rows, None] != part[None, columns])))
            i, j = np.nonzero(near)
            later = i + at < j + to
            one.append(i[later] + at)
            other.append(j[later] + to)
        at = rows.stop
    one, other = np.concatenate(one), np.concatenate(other)
    row, near = pa.array(np.concatenate([one, other])), pa.array(np.concatenate([other, one]))
    return pa.table({"word": bundle["word"].take(row), "near": bundle["word"].take(near), "near_n": bundle["n"].take(near)})


def near_words(words: DataFrame, part: int = PART) -> DataFrame:
    """(word, near, near_n) for every ordered pair of near words of ``words`` (word, n), each two letters or longer.

    ``words`` holds every word once.
    """
    length = F.char_length("word")
    shorter = words.withColumn("shorter", F.explode(F.array(length, length - 1)))
    half = F.floor(F.col("shorter") / 2).cast("int")
    stems = stored(shorter.withColumn("ending", F.explode(F.array(F.lit(False), F.lit(True))))
                   .withColumn("stem", F.when(F.col("ending"), F.right("word", half)).otherwise(F.left("word", half))), "stems")
    key = ["shorter", "ending", "stem"]
    sizes = stems.groupBy(*key).agg(F.count("*").alias("size")).where("size > 1")
    dealt = (stems.join(sizes, key).withColumn("parts", F.ceil(F.col("size") / part).cast("int"))
             .withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("word", "n", "shorter", "ending", "part", (F.col("part") != F.col("with")).alias("mixed"),
                     F.xxhash64(*key, F.least("part", "with"), F.greatest("part", "with")).alias("block")))
    dealt = stored(dealt, "blocks")
    bundles = dealt.count() // BUNDLE + 1
    # By rows, not by their few bytes: comparing takes much longer than reading.
    return (dealt.withColumn("bundle", F.pmod("block", F.lit(bundles))).repartition(bundles // 8 + 1, "bundle").groupBy("bundle")
            .applyInArrow(_near_in_bundle, "word string, near string, near_n long"))


def group_variants(docs: DataFrame, text: str = "text", ratio: int = 10, part: int = PART, **counted) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word that ``count_words`` finds in ``docs``.

    ``form`` is the most frequent near word (of equal ones the first in code-point order), if it
    occurs at least ``ratio`` times as often, and else null, as is ``form_n``.  ``root`` is where
    forms of forms end: the word itself if it has no form.  Repeated rows count each time.
    """
    words = stored(count_words(docs, text, **counted), "words")
    near = near_words(words, part).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    kept = F.col("form_n") >= ratio * F.col("n")
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                F.when(kept, F.col("best.near")).alias("form"), F.when(kept, F.col("form_n")).alias("form_n")), "forms")
    # Each form is at least ``ratio`` times as frequent as the last, so chains are short; each turn halves them.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    moved = True
    while moved:
        further = roots.toDF("at", "further")
        roots = stored(roots.join(further, F.col("root") == F.col("at"), "left")
                       .select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        moved = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
