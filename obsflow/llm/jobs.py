"""Corpus jobs over a folder with one parquet file per table; each returns its full result.

``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text), ``labels`` (doc_id,
quality), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm import (divergence, language_model, minhash, neighbours, phrases, pieces, pseudonyms, quality, shards,
                         urls, warc)
from obsflow.llm.storage import stored
from obsflow.session import memo, new_run_dir
from obsflow.sources.tables import read_table


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document, whether it fails the base rules, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    slim = docs.select("doc_id", "lang", "text")
    judged = quality.judge(slim, read_table(spark, data_dir, "labels"), store=lambda df: stored(
        df.withColumn("row", F.col("row").dropFields("text")), "quality"))
    return judged.select("row.doc_id", "counts.words.n_words", "counts.words.word_chars", "counts.marks.n_symbols",
                         "counts.lines.n_dup_lines", "counts.words.n_repeat_words", "base_failed", "kept")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near copies of every document, from two-word shingles at similarity 0.8."""
    found = minhash.near_duplicates(read_table(spark, data_dir, "documents"), width=2)
    return found.withColumnRenamed("id", "doc_id")


#: Words to each side of a phrase's rarest word among which all others count as near it: ten in a row
#: take up to nine, so a few may be put in between.
NEAR_WORDS = 12


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in ten-word phrases of benchmark items, and those items.

    ``matches`` also lists where a phrase's words only stand near each other, with ``exact`` false; the
    other columns count exact phrases alone.
    """
    index = stored(phrases.build_index(read_table(spark, data_dir, "documents")), "index")
    found = phrases.find_phrases(index, read_table(spark, data_dir, "benchmark"), near=NEAR_WORDS)
    exact = F.filter("matches", lambda m: m.exact)
    items = F.array_sort(F.array_distinct(F.transform(exact, lambda m: m.item_id.cast("string"))))
    hit = F.array_distinct(F.flatten(F.transform(exact, lambda m: F.sequence(m.start, m.end - 1))))
    return found.select(F.col("id").alias("doc_id"), "n_words", F.size(hit).cast("long").alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.size(exact) > 0).alias("contaminated"), "matches")


#: Session setting that holds the secret key of pseudonyms.
KEY_SETTING = "spark.obsflow.pseudonym.key"
#: URL rules of the crawl: what is known to be wanted and unwanted.
URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"),
             ("net/fr/", "block"))


def pseudonym_key(spark: SparkSession) -> str:
    """The key in KEY_SETTING; without one, a random key that lasts as long as the application.

    Pseudonyms under a random key can't be undone, but aren't linked with those of other runs either.
    """
    return spark.conf.get(KEY_SETTING, None) or memo(spark).setdefault(KEY_SETTING, secrets.token_hex(32))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data replaced under :func:`pseudonym_key`."""
    return pseudonyms.pseudonymise(read_table(spark, data_dir, "documents"), pseudonym_key(spark))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each crawled page by its URL, and the rule or score that says so."""
    return urls.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard (of eight, near equal in bytes) and place within it of every document."""
    placed = shards.assign_shards(read_table(spark, data_dir, "documents"), 8)
    return placed.select("row.doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "tokens")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them, dealt by id."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"), "score")


def read_piece_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the byte-fallback model in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to the very same text."""
    model = read_piece_model(model_path)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = pieces.decode(pieces.encode(docs, model), model)
    return decoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"),
                          (F.col("decoded") == F.col("text")).alias("same_text"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every crawled page to WARC archives in the checkpoint folder and list what they hold."""
    path = new_run_dir(spark, "archives")
    warc.write_pages(read_table(spark, data_dir, "pages"), path)
    records = warc.read_records(spark, path)
    return records.select(F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"), "uri")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the sources of each language differ in their words, and the 50 words that most mark each."""
    return divergence.audit_sources(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
