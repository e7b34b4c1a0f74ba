"""Web archive (WARC) files written in a fixed order and read back.

Records are sorted by id into ranges. A task writes its range as a series of files, each a
row of gzip members, and begins the next file when the compressed size reaches the limit.
Headers and digests are made anew from the payload. A file is written under a temporary name
that no other attempt uses; its final name holds the range and number, and only files that
the manifest lists are part of the archive. A task that is run again writes the same records
under other temporary names, and the manifest takes the names of the attempt that counted.

Of records with equal payloads, the one with the smallest id holds it and the others refer
to it (revisit records). A record's content begins with the head of an HTTP answer, as readers
of web archives expect; lengths and digests of payloads leave it out.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.llm.common import new_folder, stored

FILE_BYTES = 64 << 20
RECORD_DATE = "1970-01-01T00:00:00Z"  # fixed, so that equal input gives equal files
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 20
PAGE = "urn:page:"  # begins the names of records whose page has an id


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(name: str, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record with its headers; a revisit has no payload of its own."""
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": RECORD_DATE,
        "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<{PAGE}{refers_to}>", "WARC-Profile": PROFILE}
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    content = head.encode() + (payload if refers_to is None else b"")
    lines = [f"{k}: {v}" for k, v in (headers | {"Content-Length": str(len(content))}).items()]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + content + b"\r\n\r\n"


def opened(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(path if "://" in path else f"file://{path}")


def write_archive(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", body: str = "html", shared_from: int = 0, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record a row below ``folder``; return the manifest ``file, records, bytes``.

    Payloads of at least ``shared_from`` bytes are stored once. A null payload is empty. A row
    with a null key is named by its digest and place; it refers to a row with a key and an equal payload,
    and holds its payload where there is none. Rows that repeat a key are records each. Other columns are ignored; an empty table gives an empty manifest.
    """
    content = F.coalesce(F.col(body), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).cast("string").alias("url"), content.alias("payload"))
    rows = rows.withColumn("spread", F.when(F.col("key").isNull(), F.xxhash64("payload", "url")).otherwise(0))  # many null keys fill many ranges
    digests = stored(rows.select("key", "spread", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size")).where(F.col("size") >= shared_from))
    shared = stored(digests.groupBy("digest", "size").agg(F.min("key").alias("holder"), F.count("*").alias("n")).where("n > 1"))
    refers = digests.join(shared, ["digest", "size"]).where("holder is not null and not key <=> holder").select("key", "spread", "digest", F.col("holder").alias("refers_to")).distinct()
    # A page's references travel as rows of their own, just before the page, so payloads are shuffled once.
    notes = refers.select("key", F.col("digest").alias("url"), F.lit(None).cast("binary").alias("payload"), "spread", "refers_to")
    ordered = rows.withColumn("refers_to", F.lit(None).cast("long")).union(notes)
    ordered = ordered.repartitionByRange("key", "spread").sortWithinPartitions("key", "spread", F.col("payload").isNotNull(), F.sha1("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, made = TaskContext.get().partitionId(), 0, []
        target, store, name = None, None, ""
        count = size = 0

        def finish() -> None:
            target.close()
            final = f"{folder}/part-{task:06d}-{number:05d}-{attempt}.warc.gz"
            store.move(name, opened(final)[1])
            made.append((final, count, size))

        attempt, page, refers = uuid.uuid4().hex[:12], None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if page != (row["key"], row["spread"]):
                    page, refers = (row["key"], row["spread"]), {}
                if row["payload"] is None:
                    refers[row["url"]] = row["refers_to"]
                    continue
                digest = hashlib.sha1(row["payload"]).hexdigest()
                name_of = f"{PAGE}{row['key']}" if row["key"] is not None else f"urn:sha1:{digest}:{task}.{number}.{count if target else 0}"
                if target is None:
                    store, name = opened(f"{folder}/.writing-{task:06d}-{number:05d}-{attempt}")
                    target, count, size = store.open_output_stream(name, compression=None), 0, 0
                packer = zlib.compressobj(wbits=31)
                member = packer.compress(record(name_of, row["url"], row["payload"], refers.get(digest))) + packer.flush()
                target.write(member)
                count, size = count + 1, size + len(member)
                if size >= file_bytes:
                    finish()
                    target, number = None, number + 1
        if target is not None:
            finish()
        files, counts, sizes = zip(*made) if made else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(files, pa.string()), pa.array(counts, pa.int64()), pa.array(sizes, pa.int64())], ["file", "records", "bytes"])

    spark = pages.sparkSession
    store, path = opened(folder)
    store.create_dir(path, recursive=True)
    ordered.mapInArrow(write, "file string, records long, bytes long").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def members(path: str) -> Iterator[bytes]:
    """The contents of a file's gzip members, one at a time."""
    store, name = opened(path)
    with store.open_input_stream(name, compression=None) as source:
        unpacker, parts, data = zlib.decompressobj(wbits=31), [], source.read(READ_BYTES)
        while data:
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = zlib.decompressobj(wbits=31), []
            data = data or source.read(READ_BYTES)


def parsed(member: bytes) -> tuple[dict[str, str], bytes]:
    """A record's headers and payload."""
    head, _, rest = member.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


def read_archive(manifest: DataFrame) -> DataFrame:
    """``key, url, record_type, refers_to, payload, payload_bytes, payload_digest`` of every listed record.

    The payload of a revisit is null; its length and digest are those of the record it refers
    to. A response whose payload doesn't match its digest raises an error.
    """
    number = lambda name: int(name[len(PAGE) + 1 : -1]) if name.startswith(f"<{PAGE}") else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        for file in (f for batch in batches for f in batch.column(0).to_pylist()):
            rows, held = [], 0
            for headers, content in map(parsed, members(file)):
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                whole = headers["WARC-Type"] == "response"
                if whole and payload_digest(content) != digest:
                    raise ValueError(f"{headers['WARC-Record-ID']} in {file} doesn't match its digest")
                refers = number(headers["WARC-Refers-To"]) if "WARC-Refers-To" in headers else None
                rows.append((number(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], headers["WARC-Type"], refers, content if whole else None, int(headers["X-Payload-Length"]), digest))
                held += len(content)
                if held >= READ_BYTES:
                    yield pack(rows)
                    rows, held = [], 0
            if rows:
                yield pack(rows)

    files = manifest.select("file").repartition(manifest.sparkSession.sparkContext.defaultParallelism)
    return files.mapInArrow(read, "key long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string")
