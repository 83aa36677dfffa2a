"""Web pages as WARC archives with an index, read back by byte range.

Writing gives the index first: the archive, offset, length, URL and digest of
each record. Reading starts from the index rows that are wanted: sorted by
position, ranges that lie close together are read in one request.

Archives are gzip files with a member for each record, as crawlers write them.
Of pages with equal contents one is kept as a response, and the others are
revisit records that refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .files import located, new_name
from .tables import stored

INDEX = ("page_id long, url string, archive string, offset long, length long, "
         "payload_digest string")
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary")
MAX_GAP = 64 << 10  # bytes between two records that one request still covers
MAX_RANGE = 16 << 20  # bytes of one request, unless a single record is longer
ARCHIVE_PART = 128 << 20  # bytes of an archive that one task reads
NAME = "urn:x-page:"


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
            revisit: bool, digest: str, date: str) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    fields = {"WARC-Type": "revisit" if revisit else "response",
              "WARC-Record-ID": f"<{NAME}{'' if page_id is None else page_id}>",
              "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response",
              "Content-Length": str(len(block))}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if revisit:
        fields |= {"WARC-Refers-To": f"<{NAME}{'' if refers_to is None else refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_shared_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html); returns the index.

    Of pages with equal contents of at least ``min_shared_bytes`` bytes, the one
    with the largest id is the response. Null contents are empty. Of repeated ids
    with equal contents one row is the response. An empty table gives no archive.
    Tasks that are run again write new files, and the index names only those of
    the attempt that counted.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = F.sha1("html")
    shared = stored(rows.where(F.octet_length("html") >= min_shared_bytes)
                    .groupBy(digest.alias("same")).agg(F.count("*").alias("n"),
                                                       F.max("page_id").alias("response"))
                    .where("n > 1").select("same", "response"), "warc-shared")
    rows = rows.join(shared, digest == F.col("same"), "left").select(
        "page_id", "url", "html", "response",
        (F.col("same").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response")))
        .alias("revisit"))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = name = None
        for batch in batches:
            if out is None:
                name = new_name(folder, ".warc.gz")
                system, path = located(f"{folder}/{name}")
                out = system.open_output_stream(path, compression=None)
            index = []
            for page_id, url, html, response, revisit in zip(*(c.to_pylist() for c in batch)):
                payload = html.encode("utf-8", "replace")
                sha1 = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                packer = zlib.compressobj(3, wbits=31)
                data = packer.compress(_record(page_id, url, payload, response, revisit, sha1,
                                               date)) + packer.flush()
                index.append((page_id, url, name, out.tell(), len(data), sha1))
                out.write(data)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*index), (
                    pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()))],
                ["page_id", "url", "archive", "offset", "length", "payload_digest"])
        if out is not None:
            out.close()

    return stored(rows.mapInArrow(write, INDEX), "warc-index")


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines if line)


def _number(name: str | None) -> int | None:
    digits = (name or "").strip("<>").removeprefix(NAME)
    return int(digits) if digits else None


def parse_record(data: bytes) -> dict:
    """The page of one compressed record; a revisit has no payload of its own."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    return {"page_id": _number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"],
            "refers_to": _number(fields["WARC-Refers-To"]) if revisit else None,
            "payload_bytes": int(_fields(http)["Content-Length"]), "payload_digest": digest,
            "payload": None if revisit else payload}


def ranges(rows: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list]]:
    """Sorted (archive, offset, length) rows joined to ranges: archive, start, end, records."""
    archive, start, end, records = None, 0, 0, []
    for name, offset, length in rows:
        if records and (name != archive or offset - end > MAX_GAP
                        or offset + length - start > MAX_RANGE):
            yield archive, start, end, records
            records = []
        if not records:
            archive, start = name, offset
        records.append((offset, length))
        end = offset + length
    if records:
        yield archive, start, end, records


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the index rows name, read from the archives in ``folder``."""
    part = F.expr(f"offset div {ARCHIVE_PART}")
    wanted = (index.select("archive", "offset", "length").repartition("archive", part)
              .sortWithinPartitions("archive", "offset"))
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b)))
        for archive, start, end, records in ranges(rows):
            system, path = located(f"{folder}/{archive}")
            with system.open_input_file(path) as f:
                data = f.read_at(end - start, start)
            yield pa.RecordBatch.from_pylist(
                [parse_record(data[a - start:a - start + n]) for a, n in records], schema)

    return wanted.mapInArrow(read, RECORD)
