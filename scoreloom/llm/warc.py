"""Write web pages to compressed WARC archives and read archives of any size in parallel.

The reader needs no index. Each task scans a byte range of a file for the gzip magic number, validates
candidate offsets by decoding them as WARC records, and reads the records that start within its range.

Archives can be on any file system PyArrow can access from the executors: a shared mount, HDFS or an object store.
"""

import math
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoreloom.llm.frames import materialize, text_or_empty
from scoreloom.llm.warc_records import (
    Archive,
    CorruptArchiveError,
    Record,
    encode_record,
    sha1_base32,
    split_message,
)
from scoreloom.sources.folder import Folder

RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, url string, fields map<string,string>, "
    "http_fields map<string,string>, payload binary, payload_digest string"
)

_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MIN_SPLIT_BYTES = 2**20
_MAX_SPLIT_BYTES = 2**27
_BATCH_BYTES = 2**23
_RECORD_OVERHEAD_BYTES = 2**11


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), path.removeprefix("file://").removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}')}>"


def _encode_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    digest = sha1_base32(payload)
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return encode_record(fields, http_headers.encode() + payload)
    revisit_fields = {
        "WARC-Profile": _IDENTICAL_PAYLOAD,
        "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return encode_record(fields | revisit_fields, http_headers.encode())


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page that each page duplicates, if any. Detection shuffles digests, not payloads."""
    page = F.struct("page_id", "url").cast("struct<page_id: long, url: string>")
    payloads = pages.select(
        page.alias("page"), text_or_empty("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicates = (
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    return payloads.join(
        materialize(duplicates, "repeated-payloads").hint("shuffle_hash"),
        "content",
        "left",
    ).select(
        "page.*",
        "payload",
        F.nullif(F.col("original"), F.col("page")).alias("original"),
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new or empty ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID, then URL,
    is written as a response record, as are exact duplicates of that row, and the rest become revisit records.
    Null HTML is treated as empty, a missing URL becomes ``about:blank``, a null ID is omitted from the record,
    and other columns are ignored.

    Each non-empty partition is written to one temporary file and renamed on completion, so task retries are
    idempotent. Returns the path (``file``) and record count (``records``) of each file.
    """
    if Folder(pages.sparkSession, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    file_system, root = _file_system(folder)
    file_system.create_dir(root)
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        record_count = 0
        temp_path = f"{root}/.{file_name}.{uuid.uuid4().hex}.open"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            for batch in chain([first_batch], batches):
                columns = [
                    batch[column].to_pylist()
                    for column in ("page_id", "url", "original")
                ]
                for page_id, url, original, payload in zip(*columns, batch["payload"]):
                    file.write(
                        _encode_page_record(
                            page_id, url, payload.as_py(), original, date
                        )
                    )
                record_count += batch.num_rows
        file_system.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch(
            {"file": [f"{folder}/{file_name}"], "records": [record_count]}
        )

    manifest = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, "file string, records long"
    )
    return materialize(manifest, "archives")


def _record_row(file: str, record: Record) -> dict:
    fields = record.fields
    is_http = fields.get("content-type", "").startswith("application/http")
    http_fields, payload = (
        split_message(record.block) if is_http else ({}, record.block)
    )
    is_revisit = fields.get("warc-type") == "revisit"
    header_digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    return {
        "file": file,
        "offset": record.start,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "fields": fields,
        "http_fields": http_fields,
        "payload": None if is_revisit else payload,
        "payload_digest": header_digest if is_revisit else sha1_base32(payload),
    }


def _read_range(
    file: str, size: int, start: int, end: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    file_system, path = _file_system(
        unquote(file) if file.startswith("file:") else file
    )
    rows, buffered_bytes = [], 0
    with file_system.open_input_file(path) as stream:
        try:
            for record in Archive(stream, size).records(start, end):
                rows.append(_record_row(file, record))
                buffered_bytes += len(record.block) + _RECORD_OVERHEAD_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        except CorruptArchiveError as exc:
            raise CorruptArchiveError(f"{file}: {exc}") from None
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int | None = None
) -> DataFrame:
    """Read each record of the ``*.warc.gz`` files in ``folder`` exactly once, using ``RECORD_SCHEMA``.

    ``payload`` is the HTTP body, or the whole content block for non-HTTP records, and ``payload_digest`` is its
    base32 SHA-1. Revisit records have a null payload and take the digest from their header. Missing fields are
    null, a folder with no archives gives no rows, and a corrupt archive raises an error with the file and offset.

    Files are read in splits of ``split_bytes``. The default is sized to use all cores, clamped to 1-128 MiB.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    files = listing.select(
        F.col("path").alias("file"), F.col("length").alias("size")
    ).where("size > 0")
    total_bytes = files.agg(F.sum("size")).first()[0] or 0
    bytes_per_core = math.ceil(total_bytes / spark.sparkContext.defaultParallelism)
    task_bytes = min(max(bytes_per_core, _MIN_SPLIT_BYTES), _MAX_SPLIT_BYTES)
    split_bytes = split_bytes or task_bytes
    splits = (
        files.withColumn(
            "start",
            F.explode(
                F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes).cast("long"))
            ),
        )
        .withColumn("end", F.least(F.col("start") + split_bytes, "size"))
        .repartition(max(math.ceil(total_bytes / task_bytes), 1))
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                yield from _read_range(**split, schema=schema)

    return splits.mapInArrow(read_splits, RECORD_SCHEMA)
