"""URL filtering by short rule lists and, where no rule fits, by two character language models.

One variable-order Markov model is fitted to URLs that the rules allow and one to those they block.
A URL is scored by the difference of their log-likelihoods per character, and the cutoff is the one
that best separates all URLs of both kinds that the models were not fitted to.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of context; shorter contexts stand in for those not seen.
ORDER = 5
#: URLs of each kind, taken in hash order, that the models are fitted to, and the longest of them.
SAMPLE_URLS, SAMPLE_CHARS = 20_000, 2_000
#: Scores are calibrated in steps of one hundredth.
STEPS = 100
START, END = "\x02", "\x03"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null URL or one without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring_index(url, "://", 1)).otherwise(None)
    rest = F.coalesce(F.substring(url, F.length(rest) + 4, F.length(url)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (rule, verdict) of the longest fitting rule, such as ``("example.com/en/", "block")``.

    A rule fits its host and all subdomains where the path starts with the rule's path.  The list is
    part of the expression, so keep it short.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        own, slash, start = rule.partition("/")
        fits = ((host == own) | F.endswith(host, F.lit("." + own))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _counts(labelled: DataFrame) -> dict[bool, dict[str, int]]:
    """How often each string of up to ORDER + 1 characters ends at each place, by kind."""
    text = F.concat(F.lit(START), "body", F.lit(END))
    ends = labelled.select("allowed", text.alias("t")).select("allowed", "t", F.explode(F.sequence(F.lit(2), F.length("t"))).alias("i"))
    grams = ends.select("allowed", F.explode(F.array(*(
        F.when(F.col("i") > k, F.substring("t", F.col("i") - k, F.lit(k + 1))) for k in range(ORDER + 1)))).alias("gram"))
    out: dict[bool, dict[str, int]] = {True: {}, False: {}}
    for r in grams.where("gram is not null").groupBy("allowed", "gram").count().toLocalIterator():
        out[r.allowed][r.gram] = r["count"]
    return out


class MarkovModel:
    """Characters given up to ORDER before them, each order backed by the next shorter one.

    The weight of the shorter context is the number of different characters seen after the longer
    one (Witten-Bell smoothing); below all of them lie 65,536 equally likely characters.
    """

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        self.after: dict[str, tuple[int, int]] = {}
        for gram, n in counts.items():
            total, kinds = self.after.get(gram[:-1], (0, 0))
            self.after[gram[:-1]] = (total + n, kinds + 1)

    def log_probability(self, gram: str) -> float:
        """Of the last character of ``gram`` after the others."""
        p = 1 / 65536
        for k in range(len(gram)):
            part = gram[len(gram) - 1 - k:]
            seen = self.after.get(part[:-1])
            if seen is None:
                break
            p = (self.counts.get(part, 0) + seen[1] * p) / (seen[0] + seen[1])
        return math.log(p)


def _scored(df: DataFrame, counts: dict[bool, dict[str, int]]) -> DataFrame:
    """``df`` with ``score``: log-likelihood difference per character of ``body``, end included."""
    shared = df.sparkSession.sparkContext.broadcast(counts)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        allowed, blocked = MarkovModel(shared.value[True]), MarkovModel(shared.value[False])
        known: dict[str, float] = {}
        for batch in batches:
            scores = []
            for body in batch["body"]:
                text, total = START + body + END, 0.0
                for i in range(2, len(text) + 1):
                    gram = text[max(0, i - ORDER - 1):i]
                    difference = known.get(gram)
                    if difference is None:
                        if len(known) > 1_000_000:
                            known.clear()
                        difference = known[gram] = allowed.log_probability(gram) - blocked.log_probability(gram)
                    total += difference
                scores.append(total / (len(text) - 1))
            yield batch.assign(score=scores)

    return df.mapInPandas(score, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema) + ", score double")


def _best_cutoff(held_out: DataFrame) -> float:
    """Cutoff with the highest mean of both kinds' shares of right verdicts; 0 without examples.

    It lies midway between the scores on its two sides, so a clean gap is split in the middle.
    """
    rows = sorted(held_out.groupBy(F.floor(F.col("score") * STEPS).alias("step")).agg(
        F.count_if("allowed").alias("good"), F.count_if(~F.col("allowed")).alias("bad")).collect(), key=lambda r: r.step)
    good, bad = sum(r.good for r in rows), sum(r.bad for r in rows)
    if not good or not bad:
        return 0.0
    best, cutoff, good_below, bad_below = -1.0, 0.0, 0, 0
    before = rows[0].step - 1
    for r in rows:
        value = (good - good_below) / good + bad_below / bad
        if value > best:
            best, cutoff = value, (before + 1 + r.step) / 2 / STEPS
        before = r.step
        good_below, bad_below = good_below + r.good, bad_below + r.bad
    return cutoff


def _fitted(labelled: DataFrame) -> Column:
    """Whether the models learn from a URL: four fifths of the first SAMPLE_URLS of its kind in hash order."""
    order, short = F.xxhash64("body"), F.length("body") <= SAMPLE_CHARS
    sampled = F.lit(False)
    for kind in (True, False):
        first = labelled.where(short & (F.col("allowed") == kind)).select(order.alias("h"), "body").orderBy("h", "body").limit(SAMPLE_URLS)
        if last := first.agg(F.max(F.struct("h", "body"))).first()[0]:
            sampled |= (F.col("allowed") == kind) & ((order < last.h) | ((order == last.h) & (F.col("body") <= last.body)))
    return short & sampled & (F.pmod(order, F.lit(5)) != 0)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], page_id: str = "page_id", url: str = "url") -> DataFrame:
    """One row per row of ``pages``: the id, host, path, rule, verdict and score (null under a rule).

    Rules decide where they fit.  The models learn from a fixed sample of at most SAMPLE_URLS distinct
    URLs of each kind, less every fifth; all other URLs under a rule set the cutoff.  If the rules allow
    or block no URL at all there is nothing to tell apart, and the rest is allowed.
    """
    host, path = url_parts(F.col(url))
    parts = pages.select(F.col(page_id).alias("id"), F.coalesce(url, F.lit("")).alias("body"), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("ruled", rule_for(F.col("host"), F.col("path"), rules))
    plain = ["id", "host", "path", F.col("ruled.rule").alias("rule")]
    labelled = parts.where("ruled is not null").select("body", (F.col("ruled.verdict") == "allow").alias("allowed")).distinct()
    fitted = _fitted(labelled)
    counts = _counts(labelled.where(fitted))
    open_urls = parts.where("ruled is null").select("id", "host", "path", "body")
    if counts[True] and counts[False]:
        cutoff = _best_cutoff(_scored(labelled.where(~fitted), counts))
        judged = _scored(open_urls, counts).withColumn("verdict", F.when(F.col("score") >= cutoff, "allow").otherwise("block"))
    else:
        judged = open_urls.withColumns({"score": F.lit(None).cast("double"), "verdict": F.lit("allow")})
    ruled = parts.where("ruled is not null").select(*plain, "ruled.verdict", F.lit(None).cast("double").alias("score"))
    return ruled.union(judged.select("id", "host", "path", F.lit(None).cast("string"), "verdict", "score"))
