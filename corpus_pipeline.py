"""From raw documents to training ids: filter, deduplicate, decontaminate, pseudonymise, encode.

Each stage takes (spark, docs, data_dir) and returns what is left of ``docs``; all but the last keep
the columns of ``documents``.  ``run`` writes every stage's result before the next one reads it, so a
lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm import jobs, minhash, phrases, pieces, pseudonyms, quality
from obsflow.llm.storage import stored
from obsflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out what fails the base rules or lies beyond its language's certified cutoff."""
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near copies (five-word shingles, similarity 0.8)."""
    return minhash.drop_near_duplicates(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents holding ten consecutive words of a benchmark item."""
    return phrases.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format; n_chars, if there, follows the new text."""
    hidden = pseudonyms.pseudonymise(docs.withColumn("__length", F.char_length("text")), jobs.pseudonym_key(spark))
    if "n_chars" in docs.columns:
        grown = F.coalesce(F.char_length("text") - F.col("__length"), F.lit(0))
        hidden = hidden.withColumn("n_chars", F.col("n_chars") + grown)
    return hidden.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the piece ids of the whole text."""
    return pieces.encode(docs, jobs.read_piece_model())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmarks),
    ("personal data", hide_personal_data),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
