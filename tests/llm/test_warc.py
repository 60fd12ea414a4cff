import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tallyline.llm import warc
from tallyline.shared import fresh_path


def expected(rows):
    """What each page should come back as, from a plain pass over the rows."""
    data = [(page, (html or "").encode()) for page, _, html, *_ in rows]
    out = []
    for page, payload in data:
        same = [p for p, other in data if other == payload and p is not None]
        stored_by = max(same) if len(payload) >= 1000 and len(same) > 1 and page is not None else page
        kind = ("response", None) if stored_by == page else ("revisit", stored_by)
        out.append((page, len(payload), hashlib.sha1(payload).hexdigest(), *kind))
    return sorted(out, key=str)


def test_round_trip(spark):
    rng = random.Random(1)
    long = "".join(rng.choices("<p>é漢\r\n WARC/1.1", k=200_000))
    bodies = [None, "", "short", "short", "x" * 999, "x" * 999, "y" * 1000, "y" * 1000, "\r\n\r\n0\r\n\r\n" * 200, long, long, long + "!"]
    rows = [(i, f"http://example.com/{i} \n", html, 1) for i, html in enumerate(bodies)]
    rows += [(7, "http://example.com/7", "y" * 1000, 1), (11, None, long + "!", 1), (None, None, "y" * 1000, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int").repartition(4)
    folder = fresh_path(spark, "test-archives")
    warc.write_archives(pages, folder)
    found = warc.read_archives(spark, folder).collect()
    got = sorted([(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found], key=str)
    assert got == expected(rows)
    heads = [h for row in spark.read.format("binaryFile").load(folder).collect() for h, _ in warc.parse_records(bytes(row.content))]
    stored = [h["WARC-Record-ID"] for h in heads if h["WARC-Type"] == "response"]
    referred = [h["WARC-Refers-To"] for h in heads if h["WARC-Type"] == "revisit"]
    assert len(set(stored)) == len(stored) and referred and set(referred) <= set(stored)
    payloads = {r.page_id: r.payload.decode() for r in found if r.record_type == "response" and r.page_id is not None}
    assert payloads[10] == long and payloads[8] == bodies[8]


def test_missing_segments_are_noticed(spark):
    records = warc.page_records("1:0", None, "2026-01-01T00:00:00Z", "", 0, b"z" * 300_000, None)
    assert len(records) == 5
    file = b"".join(record + b"\r\n\r\n" for record in records[:2] + records[3:])
    rows = spark.createDataFrame([(bytearray(file),)], "content binary").mapInPandas(warc._read_files, warc.RECORDS)
    with pytest.raises(Exception, match="segments are missing"):
        warc.reassemble(rows).select(F.length("block")).collect()


def test_empty_table(spark):
    folder = fresh_path(spark, "test-archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archives(spark, folder).count() == 0
