import hashlib

from obsflow.llm import warc
from obsflow.session import new_run_dir


def test_records_come_back_whole(spark):
    # Made-up pages; some payloads hold whole records or parts of them.
    inner = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:666>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    rows = [(i, f"http://x.org/{i}", f"page {i} é " * (i % 70)) for i in range(300)]
    rows += [(1000, "u", inner * 20), (1001, "a b\r\nc", inner * 20), (1002, None, "WARC/1.0\r\n"), (1003, "u", inner + "é" * 5000),
             (1004, "u", None), (1005, "u", ""), (1006, "u", "\r\n\r\n" * 400), (None, "u", "z" * 2000), (1007, "u", "z" * 2000),
             (1008, "u", "z" * 2000), (1009, "u", "short"), (1010, "u", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    path = new_run_dir(spark, "archives")
    warc.write_pages(pages, path)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # files read in many splits
    got = warc.read_records(spark, path).collect()
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {(str(i) if i is not None else None, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest()) for i, _, h in rows}
    assert len(got) == len(rows) and {(r.id, r.payload_bytes, r.payload_digest) for r in got} == want
    assert {r.id: r.refers_to for r in got if r.record_type == "revisit"} == {"1000": "1001", "1007": "1008"}


def test_no_pages(spark):
    path = new_run_dir(spark, "archives")
    warc.write_pages(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_records(spark, path).count() == 0
