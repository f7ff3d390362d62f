r"""Writing pages to WARC archives and reading archives back by their chain of record boundaries.

Every record starts with ``WARC/1.0`` and tells its own length, but those words may also occur inside
a payload.  Spark therefore cuts the files at every such place, in as many tasks as they have splits,
and each piece becomes a candidate with the offset at which its record would end.  Following these
offsets from the start of each file reaches exactly the true records.  Pointer jumping does so for
all files at once: each round doubles the distance covered, so rounds grow with the logarithm of the
number of records in a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.llm.storage import BROADCAST_IDS, stored

MAGIC, BREAK = "WARC/1.0\r\n", "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8" + BREAK
#: Payloads from this size on are written once and referred to by later records.
SHARED_BYTES = 1000


def write_pages(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record per row of ``pages`` to archives in the new folder ``path``.

    Of equal payloads of at least SHARED_BYTES the one with the largest id is a response and the
    others revisit it.  Null payloads are empty; rows without an id are always responses.
    """
    body = F.coalesce(html, F.lit(""))
    pages = pages.select(F.col(page_id).alias("id"), F.regexp_replace(F.coalesce(url, F.lit("")), r"\s", "%20").alias("url"),
                         body.alias("html"), F.sha1(body.cast("binary")).alias("digest"))
    large = stored(pages.where(F.octet_length("html") >= SHARED_BYTES).select("id", "digest"), "digests")
    first = large.groupBy("digest").agg(F.max("id").alias("origin"), F.count("*").alias("n")).where("n > 1")
    again = stored(large.join(first, "digest").where("id <> origin").select("id", "digest", "origin").distinct(), "revisits")
    if again.count() <= BROADCAST_IDS:
        again = F.broadcast(again)
    content = F.concat(F.lit(HTTP), F.when(F.col("origin").isNull(), F.col("html")).otherwise(""))
    head = F.concat_ws(
        "\r\n", F.concat(F.lit(MAGIC + "WARC-Type: "), F.when(F.col("origin").isNull(), "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("origin").cast("string"), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), "url"), F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(content).cast("string")))
    records = pages.join(again, ["id", "digest"], "left").select(F.concat(head, F.lit(BREAK), content).alias("value"))
    records.write.option("lineSep", BREAK).text(path)


def _true_starts(candidates: DataFrame) -> DataFrame:
    """(file, offset) of the candidates that the chain from offset 0 of their file reaches."""
    jumps = stored(candidates.where("size is not null").select("file", "offset", (F.col("offset") + F.col("size")).alias("to")), "jumps")
    reached = stored(candidates.where("offset = 0").select("file", "offset"), "reached")
    known, before = reached.count(), -1
    while known > before:
        # Everything reached so far is one stretch of the chain; the next stretch is as long again.
        further = reached.join(jumps, ["file", "offset"]).select("file", F.col("to").alias("offset"))
        reached = stored(reached.union(further).distinct(), "reached")
        onward = jumps.toDF("file", "to", "after")
        jumps = stored(jumps.join(onward, ["file", "to"]).select("file", "offset", F.col("after").alias("to")), "jumps")
        before, known = known, reached.count()
    return reached.join(candidates.select("file", "offset"), ["file", "offset"], "left_semi")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``: id, uri, record_type, refers_to, payload_bytes,
    payload_digest (hex SHA-1 of the payload as read, for revisits of the payload referred to).

    ``id`` and ``refers_to`` are the strings after ``urn:page:``; an absent one is null.
    """
    read = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), "value", F.substring_index("value", BREAK, 1).alias("head"))
    length = F.regexp_extract("head", r"(?i)(?:^|\r\n)Content-Length: *(\d+)", 1).try_cast("long")
    sized = read.withColumn("size", F.lit(len(MAGIC)) + F.octet_length("head") + length + 2 * len(BREAK))
    whole = F.coalesce(F.col("size") == F.octet_length("value") + len(MAGIC), F.lit(False))

    def payload(value: str) -> F.Column:
        """What follows the record's and the HTTP head, without the closing break."""
        rest = F.expr(f"substr({value}, length(head) + {len(BREAK) + 1})")
        inner = F.length(F.substring_index(rest, BREAK, 1)) + len(BREAK)
        return F.substring(rest, inner + 1, F.length(rest) - inner - len(BREAK))

    pieces = stored(sized.select(
        "file", "block", "place", "head", "size", (F.octet_length("value") + len(MAGIC)).cast("long").alias("length"),
        F.when(whole, F.octet_length(payload("value"))).cast("long").alias("payload_bytes"),
        F.when(whole, F.sha1(payload("value").cast("binary"))).alias("payload_digest"),
        F.xxhash64("value").alias("code")), "pieces")
    # Offsets: pieces follow each other within a split, and splits within a file.
    blocks = pieces.groupBy("file", "block").agg(F.sum("length").alias("length"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    base = blocks.select("file", "block", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("file", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("file", "block", "place", F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("at"))
    placed = offsets.join(base, ["file", "block"]).select("place", (F.col("base") + F.col("at") - len(MAGIC)).alias("offset"))
    candidates = stored(pieces.join(placed, "place").where("offset >= 0"), "candidates")
    starts = stored(_true_starts(candidates), "starts").withColumn("true_start", F.col("offset"))
    # A payload that holds the magic words was cut.  Its pieces follow their record's start; their texts
    # are read once more, for these pieces only, and known by their hash.
    marked = candidates.join(starts, ["file", "offset"], "left")
    latest = Window.partitionBy("file").orderBy("offset")
    cut = F.last(F.when(F.col("true_start").isNotNull(), F.struct(F.col("offset").alias("start"), F.col("payload_bytes").isNull().alias("cut"))),
                 ignorenulls=True).over(latest)
    cut = stored(marked.select("file", "offset", "code", cut.alias("of")).where("of.cut").select("file", "offset", "code", "of.start"), "cut")
    texts = read.select("file", F.xxhash64("value").alias("code"), "value")
    texts = texts.join(cut.select("file", "code").distinct(), ["file", "code"], "left_semi").dropDuplicates(["file", "code"])
    joined = (cut.join(texts, ["file", "code"]).groupBy("file", "start")
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("offset", "value"))), lambda p: p.value), MAGIC).alias("all"))
              .withColumnRenamed("start", "offset"))
    records = candidates.join(starts, ["file", "offset"], "left_semi").join(joined, ["file", "offset"], "left")

    def field(name: str) -> F.Column:
        return F.nullif(F.regexp_extract("head", rf"(?i)(?:^|\r\n){name}: *([^\r\n>]*)", 1), F.lit(""))

    found = records.select(
        field("WARC-Record-ID").alias("id"), field("WARC-Refers-To").alias("refers_to"), field("WARC-Type").alias("record_type"),
        field("WARC-Target-URI").alias("uri"), field("WARC-Payload-Digest").alias("named_digest"),
        F.coalesce("payload_bytes", F.octet_length(payload("`all`"))).cast("long").alias("payload_bytes"),
        F.coalesce("payload_digest", F.sha1(payload("`all`").cast("binary"))).alias("payload_digest"))
    found = stored(found.withColumns({c: F.nullif(F.replace(F.col(c), F.lit("<urn:page:")), F.lit("")) for c in ("id", "refers_to")}),
                   "records")
    origins = (found.where("record_type = 'response'").select(
        F.col("id").alias("refers_to"), F.concat(F.lit("sha1:"), "payload_digest").alias("named_digest"),
        F.col("payload_bytes").alias("full_bytes"), F.col("payload_digest").alias("full_digest")).distinct())
    return found.join(origins, ["refers_to", "named_digest"], "left").select(
        "id", "uri", "record_type", "refers_to", F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("full_digest", "payload_digest").alias("payload_digest"))
