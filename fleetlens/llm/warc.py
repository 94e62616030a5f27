"""Web archives (WARC 1.1): writing with revisits, an index, and reads of selected records.

Every record is a gzip member of its own. Writing returns an index with each record's file,
offset and length; reading sorts the selected entries by place and fetches neighbouring
records in one range.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.files import create, open_file
from fleetlens.llm.tables import as_bytes, clean_text, key_filter, may_hold, shared_folder, small_batches, stored

_DATE = "2000-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "url string, file string, offset bigint, length bigint, digest string, record_type string"
_RECORD = "url string, record_type string, refers_to {0}, payload_bytes bigint, payload_digest string, payload binary"


def _uri(page_id: object) -> bytes:
    return b"<urn:page:%s>" % (b"" if page_id is None else re.sub(r"[\s<>]", "_", str(page_id)).encode())


def record(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object) -> bytes:
    """A response record, or a revisit record without the payload if it refers to another page."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    lines = [b"WARC/1.1", b"WARC-Type: " + (b"response" if refers_to is None else b"revisit"), b"WARC-Record-ID: " + _uri(page_id)]
    if url is not None:
        lines.append(b"WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url).encode())
    if refers_to is not None:
        lines += [b"WARC-Refers-To: " + _uri(refers_to), b"WARC-Profile: " + _PROFILE.encode()]
    lines += [b"WARC-Date: " + _DATE.encode(), b"WARC-Payload-Digest: sha256:" + digest.encode()]
    lines += [b"Content-Type: application/http; msgtype=response", b"Content-Length: %d" % len(block)]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


def parsed(member: bytes) -> dict[str, object]:
    """The fields of a record; ids as text, the payload NULL for a revisit."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page = {k: fields[name][10:-1] for k, name in (("page_id", "WARC-Record-ID"), ("refers_to", "WARC-Refers-To")) if name in fields}
    return {
        "page_id": page["page_id"] or None, "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"], "refers_to": page.get("refers_to"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest, "payload": None if revisit else payload,
    }


def write_archives(
    pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url", body_col: str = "html", min_revisit: int = 100
) -> tuple[str, DataFrame]:
    """Write a record for every page; returns the archives' folder and their index.

    Of pages with equal payloads of at least ``min_revisit`` bytes, that with the smallest id
    is stored and the others refer to it. A NULL body is an empty payload, and a NULL URL is
    left out. Only pages whose payload may recur are shuffled. Ids have to be unique.
    """
    folder = folder or shared_folder(pages.sparkSession)
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), clean_text(body_col).alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    large = pages.where(F.octet_length("payload") >= min_revisit)
    firsts = stored(large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    checked = may_hold(pages, key_filter(firsts, "digest"), "digest", flag="__maybe")
    first = F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")
    columns = ["page_id", "url", "payload", "digest"]
    again = checked.where("__maybe").join(firsts, "digest", "left").select(*columns, first)
    rows = checked.where("NOT __maybe").select(*columns, F.lit(None).cast(pages.schema["page_id"].dataType).alias("refers_to")).union(again)
    schema = T.StructType([pages.schema["page_id"], *T.StructType.fromDDL(_INDEX).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, stream = create(folder, ".warc.gz")
        at, entries = 0, []
        with stream:
            for batch in small_batches(batches):
                ids, urls, _, digests, refers = (batch.column(i).to_pylist() for i in range(5))
                places, lengths = [], []
                for k, payload in enumerate(as_bytes(batch.column(2))):
                    member = gzip.compress(record(ids[k], urls[k], payload, digests[k], refers[k]), 1, mtime=0)
                    stream.write(member)
                    places.append(at)
                    lengths.append(len(member))
                    at += len(member)
                kinds = ["response" if r is None else "revisit" for r in refers]
                columns = [batch.column(0), batch.column(1), pa.array([name] * len(ids)), pa.array(places), pa.array(lengths), batch.column(3), pa.array(kinds)]
                entries.append(pa.RecordBatch.from_arrays(columns, names=schema.names))
        yield from entries  # only once the file is complete

    return folder, stored(rows.mapInArrow(run, schema))


def read_records(folder: str, index: DataFrame, max_gap: int = 1 << 16, max_range: int = 1 << 23) -> DataFrame:
    """The records of the given index rows: page id, URL, type, reference, payload and its digest.

    Index rows may be any selection. Records at most ``max_gap`` bytes apart are read in one
    range of about ``max_range`` bytes. Stored payloads are checked against their digests.
    """
    kind = index.schema["page_id"].dataType.simpleString()
    text = T.StructType.fromDDL("page_id string, " + _RECORD.format("string"))
    arrow = pa.schema([(f.name, pa.int64() if f.name == "payload_bytes" else pa.binary() if f.name == "payload" else pa.string()) for f in text])

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[str, int, int]]]:
        near: list[tuple[str, int, int]] = []
        for batch in batches:
            for place in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                name, at, length = place
                if near and (near[-1][0] != name or at > near[-1][1] + near[-1][2] + max_gap or at + length > near[0][1] + max_range):
                    yield near
                    near = []
                near.append(place)
        if near:
            yield near

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for near in ranges(batches):
            first, end = near[0][1], near[-1][1] + near[-1][2]
            with open_file(folder, near[0][0]) as file:
                file.seek(first)
                data = file.read(end - first)
            yield from pa.Table.from_pylist([parsed(data[at - first : at - first + n]) for _, at, n in near], arrow).to_batches()

    places = index.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    records = places.mapInArrow(run, text)
    return records.withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})
