"""Web archives: writing pages as WARC records, reading them back, joining segments.

A record longer than one segment goes on in ``continuation`` records, which name
the first segment as their origin and may lie in other files. Payloads are HTTP
responses in chunked transfer framing.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm.files import new_file, open_folder
from textlens.session import new_table_path, write_table
from textlens.sources.tables import read_table

#: The standard's name for revisits whose payload is that of an earlier record.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Shorter payloads are always written in full.
MIN_REVISIT_BYTES = 100
SEGMENT_BYTES = 1 << 16
ARCHIVE_BYTES = 1 << 27
CHUNK_BYTES = 1 << 13
READ_BYTES = 1 << 20
HTTP_HEAD = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Transfer-Encoding: chunked\r\n\r\n")
RECORDS = ("record_id string, record_type string, page_id bigint, refers_to bigint, url string, "
           "payload_digest string, origin_id string, segment int, total_length bigint, block binary")


def chunked(payload: bytes) -> bytes:
    """A payload in chunked transfer framing."""
    parts = [payload[at:at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing.

    Raises ``ValueError`` if a chunk is cut short or its size is no number.
    """
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = end + 2 + size + 2
        if body[at - 2:at] != b"\r\n":
            raise ValueError("a chunk is cut short")
        parts.append(body[end + 2:at - 2])


def _record(kind: str, record_id: str, date: str, headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{record_id}>", f"WARC-Date: {date}",
             *(f"{k}: {v}" for k, v in headers.items() if v is not None),
             f"Content-Length: {len(block)}"]
    head = "WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 1, mtime=0)


def _segments(page: object, date: str, segment_bytes: int) -> Iterator[bytes]:
    """One page's record, or the segments it is cut into."""
    revisit = bool(page.revisit)
    block = HTTP_HEAD + (b"" if revisit else chunked((page.html or "").encode("utf-8", "replace")))
    record_id = str(uuid.uuid5(uuid.NAMESPACE_URL, f"{page.page_id} {page.url} {page.digest}"))
    url = page.url and " ".join(page.url.split())
    headers = {"WARC-Target-URI": url, "WARC-Payload-Digest": f"sha256:{page.digest}",
               "WARC-Page-ID": None if pd.isna(page.page_id) else page.page_id,
               "WARC-Refers-To-Page": page.original if revisit else None,
               "WARC-Profile": SAME_PAYLOAD if revisit else None,
               "Content-Type": "application/http;msgtype=response"}
    kind = "revisit" if revisit else "response"
    if len(block) <= segment_bytes:
        yield _record(kind, record_id, date, headers, block)
        return
    record_id = str(uuid.uuid4())
    for number, at in enumerate(range(0, len(block), segment_bytes), 1):
        part = block[at:at + segment_bytes]
        own = {"WARC-Segment-Number": number}
        if number == 1:
            yield _record(kind, record_id, date, headers | own, part)
        else:
            own["WARC-Segment-Origin-ID"] = f"<urn:uuid:{record_id}>"
            if at + segment_bytes >= len(block):
                own["WARC-Segment-Total-Length"] = len(block)
            yield _record("continuation", str(uuid.uuid4()), date, own, part)


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES,
                   captured: datetime | None = None) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as compressed WARC files under ``folder``.

    Returns the files' names: ``archive``. Of pages whose payloads are equal and
    have 100 bytes or more, the one with the smallest id is a response; the
    others are revisits that refer to it. Shorter payloads are all responses. A
    null html is an empty payload. Rows that repeat the smallest id are all
    responses, and so are pages whose equals all have null ids. All records bear the
    time ``captured``, by default that of this call.
    """
    date = (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint"), "url", "html",
                        F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("n_bytes"))
    originals = write_table(
        rows.where(F.col("n_bytes") >= MIN_REVISIT_BYTES).groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "page_originals")
    marked = rows.join(originals, "digest", "left").withColumn(
        "revisit", F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = (b.astype({"page_id": "Int64", "original": "Int64"}) for b in batches)
        records = (r for b in batches for page in b.itertuples() for r in _segments(page, date, segment_bytes))
        for record in records:
            with new_file(folder, ".warc.gz") as (name, out):
                for record in chain([record], records):
                    out.write(record)
                    if out.tell() >= ARCHIVE_BYTES:
                        break
            yield pd.DataFrame({"archive": [name]})

    return write_table(marked.mapInPandas(write, "archive string"), "archives")


def _members(file: object) -> Iterator[bytes]:
    """The decompressed records of one archive, one at a time."""
    data, parts = b"", []
    unzip = zlib.decompressobj(31)
    while data := data or file.read(READ_BYTES):
        parts.append(unzip.decompress(data))
        data = b""
        if unzip.eof:
            yield b"".join(parts)
            data, parts, unzip = unzip.unused_data, [], zlib.decompressobj(31)
    if parts:
        raise ValueError("the last record is cut short")


def _parsed(record: bytes) -> tuple:
    """A record's fields. Header names may be in any case, and lines may go on after white space."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}

    def number(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    digest = fields.get("warc-payload-digest")
    return (fields["warc-record-id"], fields["warc-type"].lower(), number("warc-page-id"),
            number("warc-refers-to-page"), fields.get("warc-target-uri"),
            digest and digest.removeprefix("sha256:"), fields.get("warc-segment-origin-id"),
            number("warc-segment-number"), number("warc-segment-total-length"),
            rest[:int(fields["content-length"])])


def read_records(archives: DataFrame, folder: str, segmented: bool) -> DataFrame:
    """The records of ``archives``: those cut into segments, or those in one piece.

    An archive is read by one task, record by record.
    """
    names = [f.split()[0] for f in RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)
        for name in chain.from_iterable(b["archive"] for b in batches):
            with system.open_input_file(f"{path}/{name}") as file:
                rows, held = [], 0
                for row in map(_parsed, _members(file)):
                    if (row[7] is not None) == segmented:
                        rows.append(row)
                        held += len(row[-1])
                    if held > READ_BYTES * 8:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    return archives.repartition(max(archives.count(), 1), "archive").mapInPandas(read, RECORDS)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The pages in ``archives``: ``page_id, url, record_type, refers_to, payload_digest,
    payload, complete``.

    Continuation records are grouped by their origin, ordered by segment number and
    joined. ``complete`` is false, and ``payload`` null, where a segment is missing,
    the joined length is not the stated one, or the chunked framing is broken. A
    revisit has an empty payload of its own; its digest is that of the page it
    refers to. Records in one piece are not shuffled. Records of other types, such as
    requests, are left out, and pages archived elsewhere have no ids.
    """
    whole = read_records(archives, folder, segmented=False).withColumn("blocks", F.array("block"))
    parts = read_records(archives, folder, segmented=True)
    first = F.col("segment") == 1
    joined = parts.groupBy(F.coalesce("origin_id", "record_id").alias("record_id")).agg(
        *(F.max(F.when(first, F.col(c))).alias(c)
          for c in ("record_type", "page_id", "refers_to", "url", "payload_digest")),
        F.max("total_length").alias("total_length"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"))
    fields = ["page_id", "url", "record_type", "refers_to", "payload_digest"]
    numbered = F.transform("parts", lambda p: p["segment"])
    joined = joined.select(
        *fields, F.transform("parts", lambda p: p["block"]).alias("blocks"), "total_length",
        (numbered == F.sequence(F.lit(1), F.size("parts"))).alias("gapless"))
    rows = whole.select(*fields, "blocks", F.octet_length("block").cast("bigint").alias("total_length"),
                        F.lit(True).alias("gapless")).union(joined)
    rows = rows.where(F.col("record_type").isin("response", "revisit") | F.col("record_type").isNull())

    def payload(blocks: pd.Series, length: pd.Series, gapless: pd.Series) -> pd.Series:
        out = []
        for parts, total, good in zip(blocks, length, gapless):
            block = b"".join(parts)
            head, _, body = block.partition(b"\r\n\r\n")
            try:
                if not good or len(block) != total:
                    raise ValueError("a segment is missing")
                out.append(unchunked(body) if body and b"chunked" in head.lower() else body)
            except ValueError:
                out.append(None)
        return pd.Series(out, dtype=object)

    return rows.select(*fields, F.pandas_udf(payload, "binary")("blocks", "total_length", "gapless")
                       .alias("payload")).withColumn("complete", F.col("payload").isNotNull())


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, length and digest of every page, from the archives it was written to.

    A revisit's length is that of the response it refers to.
    """
    folder = new_table_path(spark, "warc")
    archives = write_archives(read_table(spark, data_dir, "pages"), folder)
    pages = write_table(
        read_archives(archives, folder).select(
            "page_id", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
            F.when(F.col("record_type") == "revisit", F.col("payload_digest"))
            .otherwise(F.sha2("payload", 256)).alias("payload_digest"), "record_type", "refers_to"),
        "archived_pages")
    revisits = pages.where("record_type = 'revisit'")
    referred = write_table(
        pages.where("record_type = 'response'").join(
            revisits.select(F.col("refers_to").alias("page_id")).distinct(), "page_id")
        .select(F.col("page_id").alias("refers_to"), "payload_digest",
                F.col("payload_bytes").alias("full_bytes")).distinct(), "referred_pages")
    full = revisits.join(referred, ["refers_to", "payload_digest"], "left").select(
        "page_id", F.col("full_bytes").alias("payload_bytes"), "payload_digest", "record_type",
        "refers_to")
    return pages.where("record_type = 'response'").union(full)
