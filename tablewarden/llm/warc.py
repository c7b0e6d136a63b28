"""Write pages to WARC files and read them back, with long records in segments.

Records are gzip members of ``part-NNNNN.warc.gz``.  A record whose block is longer than a segment goes on
in ``continuation`` records that name the first one as their origin.
"""

from __future__ import annotations

import gzip
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
RECORD = "page_id long, uri string, type string, refers_to long, digest string, payload_bytes long, payload binary"
SEGMENT = f"{RECORD}, origin string, segment int, total long"


def chunked(payload: bytes, size: int = 4096) -> bytes:
    """``payload`` in HTTP's chunked transfer framing."""
    parts = []
    for lo in range(0, len(payload), size):
        part = payload[lo : lo + size]
        parts += [b"%x\r\n" % len(part), part, b"\r\n"]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunk(body: bytes) -> bytes:
    """The payload of a chunked body; raises ``ValueError`` if it ends early or a chunk is malformed."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
        if body[at - 2 : at] != b"\r\n":
            raise ValueError("damaged chunk")


def decode_block(block: bytes) -> bytes:
    """The payload of an HTTP response block."""
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunk(body) if b"\r\nTransfer-Encoding: chunked" in head else body


def mark_revisits(pages: DataFrame, least: int = 100) -> DataFrame:
    """``pages`` with ``payload``, ``digest``, and ``refers_to`` for pages that repeat an earlier payload.

    Of equal payloads of ``least`` bytes or more, the smallest ``page_id`` stands for all.  Rows that repeat
    that id stay responses.  A NULL id comes after all others; payloads that have only NULL ids don't refer
    to each other.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", F.col("url").alias("uri"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    firsts = (
        pages.where(F.octet_length("payload") >= least).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    other = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    return pages.join(firsts, "digest", "left").withColumn("refers_to", F.when(other, F.col("first"))).drop("first")


def record_bytes(kind: str, fields: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member; fields that are ``None`` are left out."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *[f"{k}: {v}" for k, v in fields.items() if v is not None], f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = 1 << 15) -> None:
    """Write a record for each page to a new ``folder`` on storage that all executors share.

    The payload is the page's HTML in UTF-8 (NULL: empty).  A page that repeats the payload of a smaller
    ``page_id`` becomes a ``revisit`` without payload.  A task writes its file under a name of its own and
    renames it when complete, so running twice leaves one whole file.  ``folder/files`` lists the files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        name = f"part-{context.partitionId():05d}.warc.gz"
        draft, out, records = f"{root}/.{name}.{context.taskAttemptId()}", None, 0
        for batch in batches:
            out = out or store.open_output_stream(draft, compression=None)
            for i in range(len(batch)):
                page_id, uri, payload, digest, first = (batch[c][i].as_py() for c in ("page_id", "uri", "payload", "digest", "refers_to"))
                origin = f"<urn:uuid:{uuid.uuid4()}>"
                fields = {"WARC-Record-ID": origin, "WARC-Target-URI": uri and uri.replace("\r", "%0D").replace("\n", "%0A"), "WARC-Payload-Digest": f"sha256:{digest}", "Page-ID": page_id}
                if first is not None:
                    out.write(record_bytes("revisit", fields | {"Refers-To-Page-ID": first}, HTTP + b"Content-Length: %d\r\n\r\n" % len(payload)))
                    continue
                block = HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
                count = -(-len(block) // segment_bytes)
                for k in range(count):
                    if count > 1:
                        fields["WARC-Segment-Number"] = k + 1
                        fields["WARC-Segment-Total-Length"] = len(block) if k + 1 == count else None
                    out.write(record_bytes("continuation" if k else "response", fields, block[k * segment_bytes : (k + 1) * segment_bytes]))
                    fields = {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Segment-Origin-ID": origin}
            records += len(batch)
        if out:
            out.close()
            store.move(draft, f"{root}/{name}")
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [records]})

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    mark_revisits(pages).mapInArrow(write, "file string, records long").write.parquet(f"{folder}/files")


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of each record of an uncompressed stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            key, _, value = line.decode().partition(": ")
            fields[key] = value
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("record ends early")
        yield fields, block


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page of the archives in ``folder``, whole again: see ``RECORD``.

    Records in one piece are decoded where they are read.  Only segments are shuffled: grouped by their
    origin, put in order of their numbers, checked for gaps and against the total length, and decoded.  A
    damaged record raises an error.  A revisit has no payload but the length and digest of the original.
    """
    schema = pa.schema([
        ("page_id", pa.int64()), ("uri", pa.string()), ("type", pa.string()), ("refers_to", pa.int64()), ("digest", pa.string()),
        ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("origin", pa.string()), ("segment", pa.int32()), ("total", pa.int64()),
    ])
    number = lambda fields, key: int(fields[key]) if key in fields else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            rows, size = [], 0
            with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                for fields, block in parse_records(stream):
                    segment, kind = number(fields, "WARC-Segment-Number"), fields["WARC-Type"]
                    row = {
                        "page_id": number(fields, "Page-ID"), "uri": fields.get("WARC-Target-URI"), "type": kind, "segment": segment,
                        "refers_to": number(fields, "Refers-To-Page-ID"), "digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha256:"),
                        "origin": fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]), "total": number(fields, "WARC-Segment-Total-Length"),
                    }
                    if kind == "revisit":
                        row["payload_bytes"] = int(block.partition(b"Content-Length: ")[2].split()[0])
                    else:
                        row["payload"] = block if segment else decode_block(block)
                        row["payload_bytes"] = len(row["payload"])
                    rows.append(row)
                    size += len(block)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    @F.arrow_udf("binary")
    def join(numbers: pa.Array, blocks: pa.Array, total: pa.Array) -> pa.Array:
        out = []
        for order, parts, length in zip(numbers.to_pylist(), blocks.to_pylist(), total.to_pylist()):
            block = b"".join(parts)
            if order != list(range(1, len(order) + 1)) or len(block) != length:
                raise ValueError(f"segments {order} of {length} bytes don't make a record")
            out.append(decode_block(block))
        return pa.array(out, pa.binary())

    files = spark.read.schema("file string, records long").parquet(f"{folder}/files")
    records = files.repartition(max(1, files.count()), "file").mapInArrow(read, SEGMENT)
    fields = [f.split()[0] for f in RECORD.split(", ")]
    head = F.struct("page_id", "uri", "digest")
    whole = (
        records.where("segment IS NOT NULL").groupBy("origin").agg(
            F.array_sort(F.collect_list(F.struct("segment", "payload"))).alias("parts"), F.max("total").alias("total"),
            F.first(F.when(F.col("segment") == 1, head), ignorenulls=True).alias("head"),
        )
        .withColumn("payload", join("parts.segment", "parts.payload", "total"))
        .select("head.*", F.lit("response").alias("type"), F.lit(None).cast("long").alias("refers_to"), F.octet_length("payload").cast("long").alias("payload_bytes"), "payload")
    )
    return records.where("segment IS NULL").select(*fields).unionByName(whole.select(*fields))
