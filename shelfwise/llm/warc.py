"""Web pages to WARC archives and back, as a table of chunks.

A payload longer than a chunk is written as a segmented record: one ``response`` and as
many ``continuation`` records as it takes, in order and in one file. No record is ever put
together. The reader gives one row per chunk, with its record's id, its number and the
digest of the payload up to its end, so the last chunk proves the whole payload.

Of pages with equal payloads the one with the largest id is stored, and the others become
``revisit`` records that refer to it. Rows that repeat both id and payload are all stored.
A null page has an empty payload; a null id is stored when no page with an id has its payload. An empty table gives
archives without records.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import table
from shelfwise.session import scratch_dir

CHUNK = 1 << 16
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
END = "\r\n"


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _urn(page_id) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _record(fields: dict, block: bytes) -> bytes:
    lines = ["WARC/1.1", *[f"{name}: {value}" for name, value in fields.items() if value is not None],
             f"Content-Length: {len(block)}"]
    # The writer adds the second of the two line ends that close a record.
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n"


def cuts(payload: memoryview, chunk: int) -> Iterator[memoryview]:
    """A payload in pieces of at most ``chunk`` bytes that split no character."""
    at = 0
    while len(payload) - at > chunk:
        end = at + chunk
        while end > at + chunk - 4 and payload[end] & 0xC0 == 0x80:
            end -= 1
        yield payload[at:end]
        at = end
    yield payload[at:]


def _records(date: str, chunk: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                page_id, url, digest, size, first, refers_to = (
                    batch.column(c)[i].as_py()
                    for c in ("page_id", "url", "digest", "payload_bytes", "is_first", "refers_to"))
                fields = {"WARC-Type": "response" if first else "revisit", "WARC-Record-ID": _urn(page_id),
                          "WARC-Date": date, "WARC-Target-URI": url,
                          "WARC-Payload-Digest": f"sha1:{_base32(bytes.fromhex(digest))}",
                          "X-Payload-Length": size, "Content-Type": "application/http; msgtype=response"}
                if not first:
                    fields |= {"WARC-Refers-To": _urn(refers_to), "WARC-Profile":
                               "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                    out = [_record(fields, HTTP_HEAD)]
                else:
                    payload = batch.column("payload")[i].as_buffer()
                    out = _segments(fields, memoryview(payload) if payload else memoryview(b""), chunk)
                for record in out:
                    yield pa.RecordBatch.from_arrays([pa.array([record], pa.binary())], ["value"])
    return write


def _segments(fields: dict, payload: memoryview, chunk: int) -> Iterator[bytes]:
    segmented = len(payload) > chunk
    for number, piece in enumerate(cuts(payload, chunk), 1):
        if number == 1:
            yield _record(fields | ({"WARC-Segment-Number": 1} if segmented else {}),
                          HTTP_HEAD + bytes(piece))
        else:
            yield _record({"WARC-Type": "continuation", "WARC-Date": fields["WARC-Date"],
                           "WARC-Record-ID": fields["WARC-Record-ID"][:-1] + f":{number}>",
                           "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
                           "WARC-Segment-Number": number}, bytes(piece))


def write_archives(pages: DataFrame, path: str, date: str | None = None, chunk: int = CHUNK,
                   least_bytes: int = 0) -> None:
    """Write one record per page to gzipped archives in the new folder ``path``.

    Equal payloads shorter than ``least_bytes`` are each stored.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select("page_id", F.regexp_replace("url", r"[\r\n]+", " ").alias("url"),
                         payload.alias("payload"), F.sha1(payload).alias("digest"),
                         F.octet_length(payload).alias("payload_bytes"))
    firsts = keyed.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    first = F.col("page_id").eqNullSafe(F.col("refers_to")) | (F.col("payload_bytes") < least_bytes)
    (keyed.join(firsts, "digest").withColumn("is_first", first)
     .withColumn("payload", F.when(F.col("is_first"), F.col("payload")))
     .mapInArrow(_records(date, chunk), "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", END).option("compression", "gzip").text(path))


CHUNK_SCHEMA = ("record_id string, url string, record_type string, refers_to string, chunk_number int, "
                "is_last boolean, payload binary, bytes_so_far long, digest_so_far string, "
                "declared_bytes long, declared_digest string")


def _blocks(lines: Iterator[bytes]) -> Iterator[tuple[dict, bytes]]:
    """Header fields and content of each record, by the length that its header states."""
    for line in lines:
        if line != b"WARC/1.1":
            continue
        fields = {}
        for line in lines:
            if not line:
                break
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        left, pieces = int(fields["Content-Length"]), []
        pieces.append(next(lines, b""))
        have = len(pieces[0])
        while have < left:
            pieces.append(next(lines))
            have += 2 + len(pieces[-1])
        yield fields, b"\r\n".join(pieces)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of CHUNK_SCHEMA; each file is read from its start to its end by one task."""
    names = [c.split()[0] for c in CHUNK_SCHEMA.split(", ")]
    types = {"string": pa.string(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary(),
             "long": pa.int64()}
    schema = pa.schema([(n, types[c.split()[1]]) for n, c in zip(names, CHUNK_SCHEMA.split(", "))])
    lines = (value.as_py() for batch in batches for value in batch.column("value"))
    rows, held = [], 0
    for fields, block in _blocks(lines):
        kind = fields["WARC-Type"]
        if kind != "continuation":
            head, so_far, number, running = fields, 0, 1, hashlib.sha1()
            block = block.partition(b"\r\n\r\n")[2]
            declared = int(head["X-Payload-Length"])
        else:
            number += 1
        running.update(block)
        so_far += len(block)
        revisit = head["WARC-Type"] == "revisit"
        rows.append(dict(zip(names, [
            head["WARC-Record-ID"], head.get("WARC-Target-URI"), head["WARC-Type"],
            head.get("WARC-Refers-To"), number, revisit or so_far == declared, block, so_far,
            _base32(running.digest()), declared, head["WARC-Payload-Digest"].removeprefix("sha1:")])))
        held += len(block)
        if held > 64 * CHUNK or len(rows) >= 1000:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, held = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of archives that :func:`write_archives` wrote."""
    return (spark.read.option("lineSep", END).text(path).select(F.col("value").cast("binary"))
            .mapInArrow(_chunks, CHUNK_SCHEMA))


def records(chunks: DataFrame) -> DataFrame:
    """One row per record, from its last chunk; a digest that differs fails the job."""
    intact = (F.col("record_type") == "revisit") | (F.col("digest_so_far") == F.col("declared_digest"))
    digest = F.when(intact, F.col("declared_digest")).otherwise(
        F.raise_error(F.concat(F.lit("payload digest differs in "), "record_id")))
    return chunks.where("is_last").select(
        "record_id", "url", "record_type", "refers_to", F.col("declared_bytes").alias("payload_bytes"),
        digest.alias("payload_digest"), F.col("chunk_number").alias("n_chunks"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and list what each record holds."""
    pages = table(spark, folder, "pages")
    path = scratch_dir(spark, "warc")
    write_archives(pages, path)

    def page_id(urn: str):
        return F.nullif(F.regexp_extract(urn, "^<urn:page:(.*)>$", 1), F.lit("")).cast(
            pages.schema["page_id"].dataType)

    return records(read_chunks(spark, path)).select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id("refers_to").alias("refers_to"), "n_chunks")
