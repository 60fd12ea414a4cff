"""Web archives: write pages as WARC 1.1 records and read them back.

Pages with equal payloads of at least ``REVISIT_BYTES`` are stored once: the page
with the largest id holds the payload in a ``response`` record, the others are
``revisit`` records that name it.  Responses use chunked transfer framing, and those
above ``SEGMENT_BYTES`` are divided into a first record and ``continuation``
records, which may lie in other files.

Reading puts the segments together again: continuation records are grouped by
the id of the record they continue and ordered by segment number; gaps in the
numbers, a wrong total length, damaged framing and a wrong payload digest are
errors.  Whole records are never grouped.

A NULL or empty page has an empty payload.  Rows that repeat a page id give a record
each.  A page without an id is written with an empty one and is never referred to.
Record ids consist of the page id, the payload's digest and a number that tells copies apart.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from tallyline.shared import fresh_path, materialize

REVISIT_BYTES = 1000
SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 8 << 10
# With segments of SEGMENT_BYTES this bounds a file, which is read as a whole.
RECORDS_PER_FILE = 2000

_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "page_id bigint, record_type string, record_id string, origin_id string, segment int, total_length bigint, "
    "refers_to bigint, payload_digest string, block binary"
)


def frame_chunks(payload: bytes) -> bytes:
    """Chunked transfer framing of a payload."""
    parts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unframe_chunks(body: bytes) -> bytes:
    """The payload in a chunked body."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        at = line + 2
        if size == 0:
            return b"".join(parts)
        if body[at + size : at + size + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        parts.append(body[at : at + size])
        at += size + 2


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(page: str, url: str | None, date: str, digest: str, size: int, payload: bytes | None, refers_to: str | None) -> list[bytes]:
    """The records of one page, without the blank lines that end each."""
    url = None if url is None else re.sub(r"\s", "%20", url)
    common = {"WARC-Record-ID": f"<urn:page:{page}>", "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}"}
    http = {"Content-Type": "application/http;msgtype=response"}
    if refers_to is not None:
        block = f"HTTP/1.1 200 OK\r\nContent-Length: {size}\r\n\r\n".encode()
        return [_record({"WARC-Type": "revisit", **common, "WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>", **http}, block)]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nTransfer-Encoding: chunked\r\n\r\n" + frame_chunks(payload or b"")
    segments = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    first = {"WARC-Type": "response", **common, "WARC-Segment-Number": 1 if len(segments) > 1 else None, **http}
    records = [_record(first, segments[0])]
    for number, segment in enumerate(segments[1:], 2):
        headers = {
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page}:{number}>", "WARC-Date": date,
            "WARC-Segment-Origin-ID": f"<urn:page:{page}>", "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(segments) else None,
        }
        records.append(_record(headers, segment))
    return records


@F.pandas_udf(ArrayType(BinaryType()))
def _page_records(page: pd.Series, url: pd.Series, date: pd.Series, digest: pd.Series, size: pd.Series, payload: pd.Series, refers_to: pd.Series) -> pd.Series:
    rows = zip(*(column.astype(object).where(column.notna(), None) for column in (page, url, date, digest, size, payload, refers_to)))
    return pd.Series([page_records(*row) for row in rows], dtype=object)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (``page_id, url, html``) as WARC files into the new ``folder``."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    rows = pages.select("page_id", page.alias("page"), "url", payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    payloads = materialize(rows.groupBy("page", "page_id", "digest", "size").agg(F.count(F.lit(1)).alias("n")), "payloads")
    large = payloads.filter((F.col("size") >= REVISIT_BYTES) & F.col("page_id").isNotNull())
    stored = large.groupBy("digest").agg(F.max("page_id").alias("stored_by"), F.sum("n").alias("n")).filter("n > 1").drop("n")
    stored = materialize(stored, "repeated-payloads")
    # Only pages that came more than once are shuffled, to number their copies.
    repeated = materialize(payloads.filter("n > 1").select("page", "digest"), "repeated-pages")
    copy = F.row_number().over(Window.partitionBy("page", "digest").orderBy("url"))
    rows = rows.join(repeated, ["page", "digest"], "left_anti").withColumn("copy", F.lit(1)).unionByName(
        rows.join(repeated, ["page", "digest"], "left_semi").withColumn("copy", copy)
    )
    again = F.col("page_id") != F.col("stored_by")
    date = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    records = rows.join(stored, "digest", "left").select(
        F.concat_ws(":", "page", "digest", "copy").alias("page"), "url", date.alias("date"), "digest", "size",
        F.when(~F.coalesce(again, F.lit(False)), F.col("payload")).alias("payload"),
        F.when(again, F.concat_ws(":", "stored_by", "digest", F.lit(1))).alias("refers_to"),
    )
    records = records.select(F.explode(_page_records(*records.columns)).alias("record")).select(F.col("record").cast("string"))
    # The text writer puts a record's bytes down as they are and the blank lines after it.
    records.write.option("lineSep", _END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record in a WARC file."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        version, *lines = archive[at:end].decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers["Content-Length"])
        block = archive[end + 4 : end + 4 + size]
        at = end + 4 + size + 4
        if not version.startswith("WARC/") or len(block) < size or archive[at - 4 : at] != b"\r\n\r\n":
            raise ValueError("damaged WARC record")
        yield headers, block


def _page_number(urn: str | None) -> int | None:
    number = urn.strip("<>").split(":")[2] if urn else ""
    return int(number) if number else None


def _read_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in RECORDS.split(", ")]
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for headers, block in parse_records(content):
                get = headers.get
                record_id = get("WARC-Record-ID")
                rows.append((
                    _page_number(record_id), get("WARC-Type"), record_id, get("WARC-Segment-Origin-ID", record_id),
                    int(get("WARC-Segment-Number", 0)), int(get("WARC-Segment-Total-Length", 0)),
                    _page_number(get("WARC-Refers-To")), get("WARC-Payload-Digest", "").removeprefix("sha1:"), block,
                ))
            yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})


def reassemble(records: DataFrame) -> DataFrame:
    """One row per page: segmented records joined into one block, in order."""
    names = ["page_id", "record_type", "refers_to", "payload_digest", "block"]
    segment = F.struct("segment", "block", "total_length", "record_type", "refers_to", "payload_digest")
    parts = records.filter("segment > 0").groupBy("origin_id", "page_id").agg(F.sort_array(F.collect_list(segment)).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda block, part: F.concat(block, part["block"]))
    first, last = F.col("parts")[0], F.element_at("parts", -1)
    whole = parts.select("page_id", *[first[name].alias(name) for name in names[1:4]], joined.alias("block"),
                         last["total_length"].alias("total"), (last["segment"] == F.size("parts")).alias("gapless"))
    sound = F.col("gapless") & (F.octet_length("block") == F.col("total"))
    checked = F.when(sound, F.col("block")).otherwise(F.raise_error(F.lit("segments are missing from a WARC record")).cast("binary"))
    return records.filter("segment = 0").select(names).unionByName(whole.withColumn("block", checked).select(names))


def _open_page(record_type: str, digest: str, block: bytes) -> tuple[int, bytes | None]:
    """Payload size and payload of a record's HTTP message; a revisit has the size alone."""
    head, _, body = block.partition(b"\r\n\r\n")
    if record_type == "revisit":
        return int(re.search(rb"(?i)\r\nContent-Length: *(\d+)", head)[1]), None
    payload = unframe_chunks(body) if re.search(rb"(?i)\r\nTransfer-Encoding: *chunked", head) else body
    if hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError("a payload does not match its digest")
    return len(payload), payload


def _open_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        opened = [_open_page(*row) for row in zip(batch["record_type"], batch["payload_digest"], batch["block"])]
        pages = pd.DataFrame(opened, columns=["payload_bytes", "payload"])
        yield pd.concat([batch[["page_id", "refers_to"]].astype("Int64"), batch[["record_type", "payload_digest"]], pages], axis=1)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to, payload`` of every page.

    ``payload`` is NULL for revisits; the page that ``refers_to`` names has it.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    names = "page_id bigint, refers_to bigint, record_type string, payload_digest string, payload_bytes bigint, payload binary"
    pages = reassemble(files.mapInPandas(_read_files, RECORDS)).mapInPandas(_open_pages, names)
    return pages.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload")


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Write every row of ``pages`` to archives and describe what they hold."""
    folder = fresh_path(spark, "archives")
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), folder)
    return read_archives(spark, folder).drop("payload")
