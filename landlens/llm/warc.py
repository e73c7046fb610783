"""Web pages as sharded WARC archives, with repeated payloads stored once."""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from base64 import b32encode
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landlens.llm.files import new_file, one_task_each
from landlens.session import fresh_dir, ship_package
from landlens.sources.tables import load

#: An archive ends with the record that takes it to so many compressed bytes.
FILE_BYTES = 256_000_000

MANIFEST = "file string, records long, bytes long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """The base32 SHA-1 that WARC headers carry."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record, compressed as a member of its own.

    A revisit keeps the response's HTTP headers, which state the payload's
    length, but not the payload.
    """
    digest = payload_digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if page_id is not None:
        headers["Page-ID"] = page_id
    if refers_to is not None:
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _record_id(refers_to, digest), "Refers-To-Page-ID": refers_to}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    lines = iter(stream.readline, b"\r\n")
    return dict(line.decode().rstrip("\r\n").split(": ", 1) for line in lines if b": " in line)


def read_records(stream) -> Iterator[dict]:
    """The records of an archive, with digests taken anew from stored payloads."""
    with gzip.open(stream) as archive:
        while archive.readline():
            warc = _headers(archive)
            block = archive.read(int(warc["Content-Length"]))
            archive.read(4)
            if f"sha1:{payload_digest(block)}" != warc["WARC-Block-Digest"]:
                raise ValueError(f"damaged record {warc['WARC-Record-ID']}")
            body = io.BytesIO(block)
            body.readline()
            length = int(_headers(body)["Content-Length"])
            payload = body.read() if warc["WARC-Type"] == "response" else None
            yield {
                "page_id": int(warc["Page-ID"]) if "Page-ID" in warc else None,
                "url": warc["WARC-Target-URI"],
                "record_type": warc["WARC-Type"],
                "refers_to": int(warc["Refers-To-Page-ID"]) if "Refers-To-Page-ID" in warc else None,
                "payload_bytes": length,
                "payload_digest": warc["WARC-Payload-Digest"].removeprefix("sha1:") if payload is None else payload_digest(payload),
                "payload": payload,
            }


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page, in order of ``page_id``, to archives in ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the smallest id holds the payload and the others refer to it.  A null
    ``html`` is an empty payload, a null ``url`` becomes about:blank, rows that
    repeat the first page's id and payload are stored whole as well, an empty
    table gives a manifest without files, and other columns are ignored.
    ``folder`` must be new and shared by all executors.

    The pages' HTML is shuffled once, by range.  References are found on digests
    and meet the pages in the same shuffle: each goes right before its page.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    page = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    digests = page.filter(F.octet_length("payload") >= min_revisit_bytes).select("page_id", F.sha1("payload").alias("digest"))
    repeated = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    references = (
        digests.join(repeated, "digest")
        .filter("page_id is null or page_id > refers_to")
        .select("page_id", "digest", "refers_to")
        .distinct()
    )
    rows = (
        page.withColumns({"digest": F.lit(None).cast("string"), "refers_to": F.lit(None).cast("long")})
        .unionByName(references, allowMissingColumns=True)
        .withColumn("is_page", F.col("digest").isNull())
        .repartitionByRange("page_id")
        .sortWithinPartitions("page_id", "is_page")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, nth = TaskContext.get().partitionId(), 0
        of_page: tuple[int | None, dict[str, int]] = (None, {})
        every = (row for batch in batches for at in range(0, batch.num_rows, 64) for row in batch.slice(at, 64).to_pylist())
        row = next(every, None)
        while row is not None:
            with new_file(folder, f"{task:06}-{nth:04}.warc.gz") as (stream, file):
                records = size = 0
                while row is not None and size < FILE_BYTES:
                    if of_page[0] != row["page_id"]:
                        of_page = row["page_id"], {}
                    if row["is_page"]:
                        first = of_page[1].get(hashlib.sha1(row["payload"]).hexdigest()) if of_page[1] else None
                        record = warc_record(row["page_id"], row["url"], row["payload"], first, date)
                        stream.write(record)
                        records, size = records + 1, size + len(record)
                    else:
                        of_page[1][row["digest"]] = row["refers_to"]
                    row = next(every, None)
            nth += 1
            yield pa.RecordBatch.from_pydict({"file": [file], "records": [records], "bytes": [size]})

    rows.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives that a folder's manifest lists, one row each."""
    ship_package(spark)
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
         ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch.column("file").to_pylist()):
            files, path = FileSystem.from_uri(name)
            with files.open_input_stream(path, compression=None) as stream:
                some, size = [], 0
                for record in read_records(stream):
                    some.append(record)
                    size += len(record["payload"] or b"")
                    if size > 4_000_000 or len(some) >= 1000:
                        yield pa.RecordBatch.from_pylist(some, schema=schema)
                        some, size = [], 0
                yield pa.RecordBatch.from_pylist(some, schema=schema)

    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    return one_task_each(manifest.select("file")).mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and read the archives back; one row a page, with its payload's length and digest."""
    folder = fresh_dir(spark, "warc")
    write_archives(load(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
