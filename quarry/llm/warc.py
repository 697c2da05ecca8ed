"""Web archives (WARC 1.1) written and read as rows of bounded size.

A payload longer than a segment becomes a record and numbered continuation records, as the
format provides. Each row is one segment, so neither writer nor reader builds a whole record;
digests run along from segment to segment.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.lineage import saved
from quarry.session import read_table, scratch_path

SEGMENT_BYTES = 1 << 20
# Payloads below this size are stored again rather than referred to.
REVISIT_BYTES = 1000
VERSION = b"WARC/1.1\r\n"
END = b"\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Segments in one Arrow batch are flushed at this size.
BATCH_BYTES = 8 << 20
RECORDS = (
    "record_id string, chunk int, last boolean, record_type string, refers_to string, target_uri string, "
    "payload_bytes long, payload_digest string"
)


def _cuts(payload: memoryview, size: int) -> Iterator[tuple[int, int]]:
    """Spans of at most ``size`` bytes that end between characters.

    No span holds a blank line followed by a version line, so what separates two records
    never occurs inside one.
    """
    start, mark = 0, END + VERSION
    while start < len(payload) or start == 0:
        end = min(start + size, len(payload))
        while end < len(payload) and end > start + 1 and payload[end] & 0xC0 == 0x80:
            end -= 1
        at = bytes(payload[start:end]).find(mark)
        if at >= 0:
            end = start + at + len(END) + 1
        yield start, end
        start = end
        if start >= len(payload):
            return


def _header(fields: dict[str, object]) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return VERSION + lines.encode() + b"\r\n"


def _segments(row: dict, payload: memoryview, date: str, size: int) -> Iterator[bytes]:
    """The records of one row: a revisit without payload, or a response in segments."""
    name = f"<urn:record:{row['id']}>"
    common = {
        "WARC-Record-ID": name, "WARC-Date": date,
        "WARC-Target-URI": None if row["url"] is None else quote(row["url"], safe=":/?#[]@!$&'()*+,;=%~"),
    }
    if row["refers_to"] is not None:
        yield _header({
            "WARC-Type": "revisit", **common, "WARC-Profile": PROFILE,
            "WARC-Refers-To": f"<urn:record:{row['refers_to']}>", "WARC-Payload-Digest": f"sha1:{row['digest']}",
            "Content-Length": 0,
        })
        return
    for number, (start, end) in enumerate(_cuts(payload, size), 1):
        block, whole = payload[start:end], start == 0 and end == len(payload)
        fields = {"WARC-Type": "response" if number == 1 else "continuation", **common}
        if number == 1:
            fields |= {"WARC-Payload-Digest": f"sha1:{row['digest']}", "Content-Type": "text/html; charset=utf-8"}
        else:
            fields |= {"WARC-Record-ID": f"<urn:record:{row['id']}:{number}>", "WARC-Segment-Origin-ID": name}
        fields |= {
            "WARC-Segment-Number": None if whole else number,
            "WARC-Segment-Total-Length": len(payload) if end == len(payload) and not whole else None,
            "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}",
            "Content-Length": len(block),
        }
        yield _header(fields) + bytes(block)


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    segment_bytes: int = SEGMENT_BYTES, date: str | None = None,
) -> None:
    """Writes a record per row into gzip archives under ``path``.

    Of rows with equal payloads of at least 1000 bytes, the one with the largest id is stored and
    the others refer to it. A null payload is empty; a null url leaves out its field. Rows that
    repeat the largest id are all stored. ``date`` defaults to now.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    shared = saved(
        rows.filter(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest").agg(
            F.max("id").alias("stored"), F.count("*").alias("n")
        ).filter("n > 1 AND stored IS NOT NULL").select(F.col("digest").alias("of"), "stored"),
        "shared-payloads",
    )
    marked = rows.join(shared, F.col("digest") == F.col("of"), "left").select(
        F.col("id").cast("string").alias("id"), "url", "digest",
        F.when(~F.col("id").eqNullSafe(F.col("stored")), F.col("stored")).cast("string").alias("refers_to"),
        "payload",
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            names = ("id", "url", "digest", "refers_to")
            for row, payload in zip(batch.select(names).to_pylist(), batch.column("payload")):
                for record in _segments({**row, "id": row["id"] or ""}, memoryview(payload.as_buffer()), date, segment_bytes):
                    held.append(record)
                    size += len(record)
                    if size >= BATCH_BYTES:
                        yield pa.record_batch([pa.array(held, pa.binary()).cast(pa.string())], ["value"])
                        held, size = [], 0
        if held:
            yield pa.record_batch([pa.array(held, pa.binary()).cast(pa.string())], ["value"])

    lines = marked.mapInArrow(run, "value string")
    lines.write.options(lineSep=END.decode(), compression="gzip").text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The chunked record table: a row per segment, in ``chunk`` order within a record.

    ``payload_bytes`` and ``payload_digest`` (SHA-1) cover the payload up to and with this chunk, so
    the row marked ``last`` has those of the whole. A revisit has the digest it was written with
    and no bytes. ``payload`` holds the chunk itself unless ``payloads`` is false. Gzip files are
    read from start to end by one task each, which keeps the segments of a record together. A
    segment that is cut short or out of turn raises an error.
    """

    def field(value: str | None) -> str | None:
        return value.removeprefix("<urn:record:").removesuffix(">") if value else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, total, first = hashlib.sha1(), 0, {}
        for batch in batches:
            out = []
            for value in batch.column("value"):
                head, _, rest = value.as_py().removeprefix(VERSION).partition(END)
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
                number, length = int(fields.get("WARC-Segment-Number", 1)), int(fields["Content-Length"])
                if number == 1:
                    digest, total, first, expected = hashlib.sha1(), 0, fields, 1
                if number != expected or len(rest) < length:
                    raise ValueError(f"broken record {fields['WARC-Record-ID']}")
                expected = number + 1
                block = rest[:length]
                digest.update(block)
                total += length
                revisit = first["WARC-Type"] == "revisit"
                out.append({
                    "record_id": field(first["WARC-Record-ID"]), "chunk": number,
                    "last": "WARC-Segment-Number" not in fields or "WARC-Segment-Total-Length" in fields,
                    "record_type": first["WARC-Type"], "refers_to": field(first.get("WARC-Refers-To")),
                    "target_uri": first.get("WARC-Target-URI"), "payload_bytes": total,
                    "payload_digest": first["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest.hexdigest(),
                    **({"payload": block} if payloads else {}),
                })
            if out:
                yield pa.RecordBatch.from_pylist(out, schema)

    kinds = {"string": pa.string(), "int": pa.int32(), "boolean": pa.bool_(), "long": pa.int64()}
    columns = [c.split(" ") for c in RECORDS.split(", ")]
    schema = pa.schema([(name, kinds[kind]) for name, kind in columns] + ([("payload", pa.binary())] if payloads else []))
    lines = spark.read.option("lineSep", (END + VERSION).decode()).text(path).select(F.col("value").cast("binary").alias("value"))
    return lines.mapInArrow(run, RECORDS + (", payload binary" if payloads else ""))


def record_summary(records: DataFrame) -> DataFrame:
    """One row per record, revisits completed from the responses they refer to."""
    whole = records.filter("last").drop("chunk", "last")
    stored = whole.filter("record_type = 'response'").select(
        F.col("record_id").alias("of"), F.col("payload_digest").alias("of_digest"), F.col("payload_bytes").alias("of_bytes")
    ).distinct()
    same = (F.col("refers_to") == F.col("of")) & (F.col("payload_digest") == F.col("of_digest"))
    return whole.join(stored, same, "left").select(
        "record_id", F.coalesce("of_bytes", "payload_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page and returns what the archives hold of each."""
    pages = read_table(spark, data_dir, "pages")
    path = scratch_path(spark, "warc")
    write_archives(pages, path)
    records = saved(read_archives(spark, path, payloads=False), "warc-records")
    kind = pages.schema["page_id"].dataType
    return record_summary(records).select(
        F.expr(f"try_cast(record_id AS {kind.simpleString()})").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").cast(kind).alias("refers_to"),
    )
