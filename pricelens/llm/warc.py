"""Pages as WARC archives with an index, and reads of chosen records by byte range.

The archives hold one gzip member per record, so a record can be read on its
own.  Writing returns an index with file, offset and length of every record;
reading takes any rows of it, sorts them by place and fetches neighbours with
one request.  Archives go to a file system that all executors reach.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.shared import text_batches
from pricelens.session import new_work_dir
from pricelens.sources.tables import read, settle

# Shorter payloads are stored again each time: a revisit record would save nothing.
LEAST_REVISITED_BYTES = 1000
ARCHIVE_BYTES = 256 << 20
# Records closer than this are fetched together, up to so many bytes at once.
GAP_BYTES, RANGE_BYTES = 64 << 10, 4 << 20
INDEX = "file string, offset long, length long, page_id long, url string, payload_digest string, record_type string"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
_INDEX_NAMES = [c.split()[0] for c in INDEX.split(", ")]
_INDEX_TYPES = [pa.int64() if c.endswith("long") else pa.string() for c in INDEX.split(", ")]
_END = b"\r\n\r\n"


def _header(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return "\r\n".join(lines).encode() + _END


def _record_id(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def _record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, revisit: bool, date: str) -> tuple[bytes, str]:
    """One record as a gzip member, and the hexadecimal digest of its payload."""
    payload = (html or "").encode()
    digest = hashlib.sha1(payload)
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if revisit else http + payload
    head = _header("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest.digest()).decode(),
        "WARC-Refers-To": _record_id(refers_to) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    })
    return gzip.compress(head + block + _END, 1, mtime=0), digest.hexdigest()


def _parsed(member: bytes) -> tuple[dict, bytes]:
    """Fields of a record's result row and its payload; the payload must fit its digest."""
    head, _, rest = gzip.decompress(member).partition(_END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(_END)
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if fields["WARC-Type"] == "response" and (hashlib.sha1(payload).hexdigest() != digest or len(payload) != size):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def page(field: str) -> int | None:
        number = fields.get(field, "").removeprefix("<urn:x-page:").removesuffix(">")
        return int(number) if number else None

    row = {
        "page_id": page("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest,
        "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
    }
    return row, payload


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per page below ``folder`` and return the index.

    Of pages with equal payloads, long enough, the one with the largest id
    is stored and the others refer to it; rows that repeat that id are stored
    too.  A null page counts as empty.  A task that is run again writes new
    files, and only the files that the index names belong to the archive.
    """
    text_batches(pages.sparkSession)
    rows = pages.select(
        F.col("page_id").cast("long"), "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest")
    )
    again = settle(
        rows.where(F.octet_length("html") >= LEAST_REVISITED_BYTES).groupBy("digest")
        .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").select("digest", "stored"),
        "warc-repeats",
    )
    planned = rows.join(again, "digest", "left").select(
        "page_id", "url", "html", "stored", (F.col("stored").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored"))).alias("revisit")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder)
        fs.create_dir(root)
        out, name, offset = None, "", 0
        for batch in batches:
            index = []
            for page_id, url, html, stored, revisit in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or offset >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = fs.open_output_stream(f"{root}/{name}", compression=None)
                member, digest = _record(page_id, url, html, stored, revisit, date)
                out.write(member)
                index.append((f"{folder}/{name}", offset, len(member), page_id, url, digest, "revisit" if revisit else "response"))
                offset += len(member)
            if index:
                columns = [pa.array(c, kind) for c, kind in zip(zip(*index), _INDEX_TYPES)]
                yield pa.RecordBatch.from_arrays(columns, names=_INDEX_NAMES)
        if out is not None:
            out.close()

    return settle(planned.mapInArrow(write, INDEX), "warc-index")


def _ranges(rows: list[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Neighbouring rows ``(file, offset, length)`` that one request fetches."""
    group: list[tuple[str, int, int]] = []
    for row in rows:
        if group:
            last = group[-1]
            near = row[0] == last[0] and 0 <= row[1] - (last[1] + last[2]) <= GAP_BYTES
            if not near or row[1] + row[2] - group[0][1] > RANGE_BYTES:
                yield group
                group = []
        group.append(row)
    if group:
        yield group


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records that the rows of ``index`` name, each checked against its digest.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and, unless left out, ``payload`` (null in
    a revisit record).
    """
    schema = RECORD + ", payload binary" * payloads
    names = [c.split()[0] for c in schema.split(", ")]
    types = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]] for c in schema.split(", ")]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, source = "", None
        for batch in batches:
            for group in _ranges(list(zip(*(c.to_pylist() for c in batch.columns)))):
                if group[0][0] != path:
                    path = group[0][0]
                    fs, place = FileSystem.from_uri(path)
                    source = fs.open_input_file(place)
                start = group[0][1]
                data = source.read_at(group[-1][1] + group[-1][2] - start, start)
                rows = []
                for _, offset, length in group:
                    row, payload = _parsed(data[offset - start : offset - start + length])
                    rows.append({**row, "payload": payload if row["record_type"] == "response" else None})
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names=names)

    places = index.select("file", "offset", "length").repartitionByRange("file", "offset")
    return places.sortWithinPartitions("file", "offset").mapInArrow(fetch, schema)


def page_archive_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, then read all records back."""
    index = write_archives(read(spark, base_dir, "pages"), new_work_dir(spark, "warc"))
    return read_records(index, payloads=False)
