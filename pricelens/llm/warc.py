"""Write web captures to WARC archives and read archives of any size back.

A payload travels as a chunked record table: one row per record and chunk
number, so that neither writer nor reader holds a large record whole.  Every
row carries the digest of the payload up to its end; the last row's digest is
that of the record.

Each task writes its own archive, a gzip member per record, as other tools
expect.  Captures with the payload of another one are written as revisits,
which only refer to it.  Archives are opened through Arrow's file systems, so
paths may be local, shared or remote.
"""

from __future__ import annotations

import base64
import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.graph import settled
from pricelens.llm.lookups import with_facts
from pricelens.session import fresh_path, materialize, ship_package
from pricelens.sources.tables import read_table

CHUNK_BYTES = 256 << 10
BATCH_BYTES = 8 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = pa.schema([("archive", pa.string()), ("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
                    ("capture", pa.string()), ("refers_to", pa.string()), ("chunk", pa.int64()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("is_last", pa.bool_()), ("data", pa.binary())])


def _digest(state) -> str:
    return base64.b32encode(state.digest()).decode()


def _record_id(capture: str | None, digest: str) -> str:
    """The same capture always has the same identifier, so that a revisit can
    name a record in another task's archive."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{capture}:{digest}").urn


def _open(path: str, write: bool):
    """A byte stream of a file on any file system that Arrow knows; a new
    file's folder is made."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    system, inner = FileSystem.from_uri(path)
    if write:
        system.create_dir(inner.rpartition("/")[0], recursive=True)
        return system.open_output_stream(inner, compression=None)
    return system.open_input_stream(inner, compression=None)


def chunked_payloads(rows: DataFrame, payload: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per ``chunk_bytes`` of the binary column ``payload``, which
    gives way to ``chunk`` (from 0) and ``data``; an empty one has one row."""
    last = F.greatest(F.ceil(F.octet_length(payload) / chunk_bytes) - 1, F.lit(0)).cast("int")
    numbered = rows.select("*", F.explode(F.sequence(F.lit(0), last)).alias("chunk"))
    return numbered.withColumn("data", F.substring(payload, F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes))).drop(payload)


def _write(folder: str, written_at: str):
    """Append each record's chunks, which arrive in order, to this task's
    archive and report its path."""

    def head(row: dict) -> bytes:
        digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n"
        revisit = row["original"] is not None
        fields = {
            "WARC-Type": "revisit" if revisit else "response",
            "WARC-Record-ID": f"<{_record_id(row['capture'], digest)}>", "WARC-Date": written_at,
            "WARC-Target-URI": None if row["url"] is None else quote(row["url"], safe=":/?#[]@!$&'()*+,;=%-._~"),
            "WARC-Refers-To": f"<{_record_id(row['original'], digest)}>" if revisit else None,
            "WARC-Profile": IDENTICAL if revisit else None,
            "WARC-Payload-Digest": f"sha1:{digest}", "X-Capture": None if row["capture"] is None else quote(row["capture"]),
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + (0 if revisit else row["size"])}
        lines = [f"{k}: {v}" for k, v in fields.items() if v is not None]
        return "\r\n".join(["WARC/1.1", *lines, "", http]).encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, records = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            data = batch.column("data")
            for i, row in enumerate(batch.drop_columns(["data"]).to_pylist()):
                if row["chunk"] == 0:
                    file = file or _open(path, write=True)
                    member, state = zlib.compressobj(6, wbits=31), sha1()
                    file.write(member.compress(head(row)))
                if row["original"] is None:
                    chunk = data[i].as_buffer()
                    state.update(chunk)
                    file.write(member.compress(chunk))
                    if row["is_last"] and state.hexdigest() != row["digest"]:
                        raise ValueError(f"payload of capture {row['capture']} changed while it was written")
                if row["is_last"]:
                    file.write(member.compress(b"\r\n\r\n") + member.flush())
                    records += 1
        if file:
            file.close()
            yield pa.RecordBatch.from_pydict({"archive": [path], "records": [records]})

    return run


def write_archives(rows: DataFrame, path: str, id_col: str, url_col: str, payload_col: str, min_revisit_bytes: int = 0,
                   chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write a record per row to archives in the folder ``path``; returns
    ``archive`` and ``records`` of each file.

    Of captures with equal payloads of at least ``min_revisit_bytes``, the one
    with the largest id holds the payload and the others refer to it.  A
    missing payload is empty.  Rows repeating that id and payload all hold it.
    A row without an id refers to an equal one that has an id, if any, and
    holds its payload otherwise.  An empty table writes no archive.  Files of
    a task that failed are not reported, so they are never read.
    """
    ship_package(rows.sparkSession)
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    texts = rows.select(F.col(id_col).alias("_id"), F.col(id_col).cast("string").alias("capture"),
                        F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    texts = texts.withColumn("digest", F.sha1("payload")).withColumn("size", F.octet_length("payload"))
    groups = (texts.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.max("_id").alias("keeper"), F.count("*").alias("held"))
              .where("held > 1 AND keeper IS NOT NULL"))
    known = with_facts(texts, groups, "digest", "held")
    original = F.when(~F.col("keeper").eqNullSafe(F.col("_id")), F.col("keeper").cast("string"))
    ready = known.select("capture", "url", "digest", "size", original.alias("original"),
                         F.when(original.isNull(), F.col("payload")).otherwise(F.lit(b"")).alias("payload"))
    chunks = chunked_payloads(ready, "payload", chunk_bytes)
    last = F.col("original").isNotNull() | ((F.col("chunk") + 1) * chunk_bytes >= F.col("size"))
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return materialize(chunks.withColumn("is_last", last).mapInArrow(_write(path, now), "archive string, records bigint"), "archives")


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """The archives of a folder or pattern, as ``archive``; no content is read."""
    return spark.read.format("binaryFile").load(path).select(F.col("path").alias("archive"))


def _fields(stream) -> dict[str, str] | None:
    """Named fields of the next record, or nothing at the archive's end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError("no record begins where one should")
    fields, name = {}, None
    while (line := stream.readline()).strip():
        text = line.decode("utf-8", "replace")
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def record_chunks(stream, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """Rows of the chunked record table for one archive, plain or gzipped."""
    stream = io.BufferedReader(stream)
    if stream.peek(2)[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    while (fields := _fields(stream)) is not None:
        if "content-length" not in fields:
            raise EOFError("the archive ends within a record's fields")
        left = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            while left > 0 and (line := stream.readline(left)):
                left -= len(line)
                if not line.strip():
                    break
        kind, state, size, chunk = fields.get("warc-type"), sha1(), 0, 0
        urn = lambda name: fields[name].strip("<>") if name in fields else None
        record = {"record_id": urn("warc-record-id"), "record_type": kind, "url": fields.get("warc-target-uri"),
                  "capture": fields.get("x-capture"), "refers_to": urn("warc-refers-to")}
        while chunk == 0 or left > 0:
            data = stream.read(min(left, chunk_bytes))
            if len(data) < min(left, chunk_bytes):
                raise EOFError(f"the archive ends within record {record['record_id']}")
            state.update(data)
            left, size = left - len(data), size + len(data)
            stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
            yield record | {"chunk": chunk, "payload_bytes": size, "is_last": left == 0, "data": data,
                            "payload_digest": stated if kind == "revisit" and stated else _digest(state)}
            chunk += 1


def read_chunks(archives: DataFrame, with_data: bool = True, chunk_bytes: int = CHUNK_BYTES, damaged_ok: bool = False) -> DataFrame:
    """The chunked record table of all archives named in column ``archive``.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) cover the payload
    up to the row's end; a revisit has one row, without data, and the digest
    it states.  Without ``with_data`` only the last row of each record is
    returned, and no payload leaves the reader.  An archive that is cut off or
    damaged raises an error, or with ``damaged_ok`` ends where the damage is:
    the record there has no last row.
    """
    ship_package(archives.sparkSession)
    schema = CHUNKS if with_data else CHUNKS.remove(len(CHUNKS) - 1)

    def rows(path: str) -> Iterator[dict]:
        with _open(path, write=False) as file:
            try:
                for row in record_chunks(file, chunk_bytes):
                    if with_data:
                        yield row | {"archive": path}
                    elif row["is_last"]:
                        yield {k: v for k, v in row.items() if k != "data"} | {"archive": path}
            except (EOFError, OSError, ValueError, KeyError, zlib.error):
                if not damaged_ok:
                    raise

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, held = [], 0
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                for row in rows(path):
                    ready.append(row)
                    held += 500 + len(row.get("data", b""))
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(ready, schema)
                        ready, held = [], 0
        yield pa.RecordBatch.from_pylist(ready, schema)

    kinds = {pa.int64(): "bigint", pa.bool_(): "boolean", pa.binary(): "binary"}
    return archives.select("archive").mapInArrow(run, ", ".join(f"{f.name} {kinds.get(f.type, 'string')}" for f in schema))


def read_records(archives: DataFrame, damaged_ok: bool = False) -> DataFrame:
    """One row per record: its fields, ``payload_bytes``, ``payload_digest``
    and, for a revisit, ``original``, the capture that holds its payload.

    A revisit's size is that of the record it refers to; if none of the
    archives holds that record, size and ``original`` are missing.
    """
    files = archives.count()
    found = settled(read_chunks(archives.repartition(max(files, 1)), with_data=False, damaged_ok=damaged_ok).drop("chunk", "is_last"))
    wanted = found.where("record_type = 'revisit' AND refers_to IS NOT NULL").groupBy("refers_to").agg(F.count("*").alias("held"))
    held = found.where("record_type <> 'revisit'").groupBy(F.col("record_id").alias("refers_to")).agg(
        F.max(F.struct("payload_bytes", F.col("capture").alias("original"))).alias("_at"))
    facts = wanted.join(held, "refers_to").select("refers_to", "held", F.col("_at.payload_bytes").alias("_bytes"), "_at.original")
    size = F.when(F.col("record_type") == "revisit", F.col("_bytes")).otherwise(F.col("payload_bytes"))
    return with_facts(found, facts, "refers_to", "held").withColumn("payload_bytes", size).drop("_bytes")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives and read back: size and digest of every
    payload, and which capture holds it."""
    archives = write_archives(read_table(spark, folder, "pages"), fresh_path(spark, "warc"), "page_id", "url", "html")
    return read_records(archives).select(
        F.col("capture").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("original").cast("bigint").alias("refers_to"))
