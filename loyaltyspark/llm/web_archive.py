"""WARC archives: write pages as records, index them, and read records by byte range.

Each record is a gzip member of its own, so it can be read alone. Writing
returns the index first: file, offset, length, address and digest of every
record. Reading sorts the chosen index rows by place, joins neighbouring
ranges into one read, and checks every payload against its digest.

Of pages with the same payload of at least ``LEAST_SHARED`` bytes, the first
is stored and the others are revisit records that refer to it.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyaltyspark.llm.staging import stage
from loyaltyspark.sources.catalog import new_run_folder

LEAST_SHARED = 100
#: Records are read in ranges of about this many bytes; gaps up to GAP_BYTES are read over.
RANGE_BYTES, GAP_BYTES = 8 << 20, 64 << 10
LEVEL = 1

_INDEX = "page_id string, url string, record_type string, payload_digest string, file string, offset bigint, length bigint"
_RECORD = "page_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes bigint"


def record_bytes(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One record with its HTTP response; a revisit leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{quote(page_id or '')}>",
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{quote(refers_to)}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(body)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    coder = zlib.compressobj(LEVEL, wbits=31)
    return coder.compress(head.encode() + b"\r\n" + body + b"\r\n\r\n") + coder.flush()


def parse_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """(WARC fields, HTTP fields, payload) of one record."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, _fields(http), payload


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def find_revisits(pages: DataFrame) -> DataFrame:
    """(page, digest, refers_to) for pages whose payload an earlier page has."""
    html = F.coalesce("html", F.lit(""))
    digests = pages.select(F.col("page_id").alias("page"), F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size")).where(F.col("size") >= LEAST_SHARED)
    firsts = digests.groupBy("digest").agg(F.min("page").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return digests.join(firsts, "digest").where("page <> refers_to").select("page", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page as a record below ``folder`` and return the index.

    Each task attempt writes a file of its own, and the index names only those
    of attempts that succeeded, so a repeated task leaves no record twice.
    """
    html = F.coalesce("html", F.lit(""))
    revisits = find_revisits(pages)
    same = (pages["page_id"] == revisits["page"]) & (F.sha2(html, 256) == revisits["digest"])
    rows = pages.join(revisits.hint("shuffle_hash"), same, "left").select(
        pages["page_id"].cast("string").alias("page_id"), pages["url"], html.alias("html"), F.col("refers_to").cast("string").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name, offset, out = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            index = []
            for page_id, url, text, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                payload = text.encode()
                digest = hashlib.sha256(payload).hexdigest()
                record = record_bytes(page_id, url, payload, digest, refers_to)
                out = out or system.open_output_stream(f"{root}/{name}", compression=None)
                out.write(record)
                index.append((page_id, url, "response" if refers_to is None else "revisit", digest, name, offset, len(record)))
                offset += len(record)
            columns = zip(*index, strict=True) if index else [()] * 7
            kinds = [pa.string()] * 5 + [pa.int64()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=[f.split()[0] for f in _INDEX.split(", ")])
        if out:
            out.close()

    return stage(rows.mapInArrow(write, _INDEX), "archive-index")


def join_ranges(places: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) places that one read should cover."""
    group: list[tuple[int, int]] = []
    for offset, length in sorted(places):
        if group and (offset - sum(group[-1]) > GAP_BYTES or offset + length - group[0][0] > RANGE_BYTES):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def read_records(index: DataFrame, folder: str, with_payload: bool = False) -> DataFrame:
    """The records of the given index rows: fields, payload size and digest, and the payload if asked for.

    Fails where a payload doesn't match its digest. A revisit has no payload.
    """
    place = F.struct("offset", "length")
    near = index.groupBy("file", F.floor(F.col("offset") / RANGE_BYTES).alias("range")).agg(F.collect_list(place).alias("places"))
    names = [f.split()[0] for f in _RECORD.split(", ")] + ["payload"] * with_payload

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, places in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with system.open_input_file(f"{root}/{name}") as file:
                    for group in join_ranges([(p["offset"], p["length"]) for p in places]):
                        begin = group[0][0]
                        data = file.read_at(sum(group[-1]) - begin, begin)
                        rows = [_row(data[at - begin : at - begin + length]) for at, length in group]
                        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
                        arrays = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                        yield pa.RecordBatch.from_arrays(arrays[: len(names)], names=names)

    return near.select("file", "places").mapInArrow(read, _RECORD + ", payload binary" * with_payload)


def _row(member: bytes) -> tuple:
    warc, http, payload = parse_record(member)
    digest = warc["WARC-Payload-Digest"].removeprefix("sha256:")
    page, refers_to = (unquote(warc[f][len("<urn:page:") : -1]) if f in warc else None for f in ("WARC-Record-ID", "WARC-Refers-To"))
    if warc["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of page {page} doesn't match its digest")
    return page or None, warc.get("WARC-Target-URI"), warc["WARC-Type"], refers_to, digest, int(http["Content-Length"]), payload


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive all pages below the session's work folder, then read every record back.

    A null page has an empty payload, and a null address is left out. Rows
    that repeat a page are separate records.
    """
    folder = new_run_folder(pages.sparkSession, "page-archives")
    records = read_records(write_archives(pages.select("page_id", "url", "html"), folder), folder)
    kind = pages.schema["page_id"].dataType
    return records.select(
        F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"), "url")
