"""Write pages to WARC archives and read archives in parallel by byte range.

A task that starts in the middle of a file cannot distinguish a real record from an archive embedded
in a payload. Tasks therefore first list every offset that parses as a record, along with the offset
of its successor. Only candidates reachable from the start of the file are real records, and pointer
jumping finds them in a number of iterations logarithmic in the number of ranges per file.

Tasks open files with PyArrow, so a folder may be on any shared file system that PyArrow supports.
"""

import base64
import hashlib
import io
import itertools
import math
import re
import uuid
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm import arrays, warc_records
from tickloom.operators import skew
from tickloom.sources.files import Location, save
from tickloom.sources.scratch import materialize, create_scratch_folder, scratch_scope

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"
OUTPUT_BATCH_BYTES = 4 * 2**20
# Target number of byte ranges per task, once there are enough to keep every core busy.
RANGES_PER_TASK = 64
ARCHIVE_SCHEMA = pa.schema(
    {"path": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
CANDIDATE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "successor": pa.int64(),
        "exit": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in upper-case base32, the usual encoding in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 1,
    max_file_bytes: int = 2**30,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to an empty folder.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest page ID becomes a response record and the others
    become revisit records. Rows without an ID are always responses, and duplicate rows are each written.
    A null URL becomes ``about:blank``. A file gets its final name only once it is complete, and task
    retries are idempotent.

    Returns a manifest of the written files with schema ``ARCHIVE_SCHEMA``.
    """
    spark = pages.sparkSession
    if Location(spark, folder).names("part-"):
        raise FileExistsError(f"{folder} already holds archives")
    Location(spark, folder).make_folder()
    folder = Location(spark, folder).qualified()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    suffix = ".warc" if gzip_level is None else ".warc.gz"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk]
            for batch in batches
            for chunk in arrays.pieces(batch["payload"])
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        records = (
            warc_records.serialize(*_build_record(date, **row), gzip_level)
            for row in rows
        )
        for file_index, first_record in enumerate(records):
            file_name = (
                f"part-{TaskContext.get().partitionId():05d}-{file_index:04d}{suffix}"
            )
            manifest_row = _write_file(
                folder,
                file_name,
                itertools.chain([first_record], records),
                max_file_bytes,
            )
            yield pa.RecordBatch.from_pylist([manifest_row], ARCHIVE_SCHEMA)

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    payloads_df = pages.select(
        F.col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    payloads_df = payloads_df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    manifest_path = create_scratch_folder(spark, "manifest")
    schema = from_arrow_schema(ARCHIVE_SCHEMA)
    with scratch_scope():
        joined_df = skew.attach(
            payloads_df,
            _find_revisits(payloads_df, min_revisit_bytes),
            ["page_id", "content"],
            "left",
        )
        sorted_df = joined_df.sortWithinPartitions("page_id", "content", "url")
        save(
            sorted_df.mapInArrow(write_partition, schema), manifest_path, mode="append"
        )
    return spark.read.schema(schema).parquet(manifest_path)


def _find_revisits(payloads_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page_id``, ``content`` and the ``original`` page ID of each duplicate, without shuffling payloads."""
    eligible_df = payloads_df.where(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    )
    digests_df = materialize(eligible_df.select("page_id", "content"))
    groups_df = digests_df.groupBy("content").agg(
        F.min("page_id").alias("original"), F.max("page_id").alias("last")
    )
    originals_df = groups_df.where(F.col("original") != F.col("last")).select(
        F.hex("content").alias("key"), "original"
    )
    duplicates_df = skew.attach(
        digests_df.withColumn("key", F.hex("content")), originals_df, ["key"]
    ).drop("key")
    return duplicates_df.where(F.col("page_id") != F.col("original")).distinct()


def _build_record(
    date: str,
    page_id: int | None,
    content: bytes,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> tuple[dict[str, str], bytes]:
    def build_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{target_page_id}/{content.hex()}').urn}>"

    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields[PAGE_ID_FIELD] = str(page_id)
    if original is not None:
        fields |= {
            "WARC-Refers-To": build_record_id(original),
            "WARC-Profile": REVISIT_PROFILE,
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return fields, http_header.encode() + (payload if original is None else b"")


def _write_file(
    folder: str, file_name: str, records: Iterator[bytes], max_bytes: int
) -> dict:
    """Write records until the file reaches ``max_bytes`` or the input ends, and return its manifest row.

    Data goes to a temporary file first, which readers ignore because its name starts with an underscore.
    """
    file_system, path = _resolve_file_system(folder)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    record_count = 0
    bytes_written = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        for record in records:
            record_count, bytes_written = record_count + 1, bytes_written + file.write(
                record
            )
            if bytes_written >= max_bytes:
                break
    file_system.move(temp_path, f"{path}/{file_name}")
    return {
        "path": f"{folder}/{file_name}",
        "records": record_count,
        "bytes": bytes_written,
    }


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int = 8 * 2**20,
    max_block_bytes: int = 2**30,
) -> DataFrame:
    """Read the archives at a path or glob as ``RECORD_SCHEMA`` rows, in byte ranges of ``split_bytes``.

    Files may be uncompressed or gzipped per record. ``payload_digest`` is computed from the payload
    as read. At the first corrupt record in a file, one row reports the offset and the ``problem``,
    and the rest of the file is skipped. Empty files produce no rows. A record must fit in a single
    row, so a valid record whose block exceeds ``max_block_bytes`` raises an error.
    """
    files_df = materialize(
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .where("length > 0")
    )
    range_count = F.ceil(F.col("length") / split_bytes)
    total_ranges, max_ranges = files_df.agg(
        F.sum(range_count), F.max(range_count)
    ).first()
    num_tasks = max(
        min(total_ranges or 1, 4 * spark.sparkContext.defaultParallelism),
        (total_ranges or 0) // RANGES_PER_TASK,
    )

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield _find_candidate_offsets(
                row["path"], row["start"], row["start"] + split_bytes
            )

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            stop = (row["offset"] // split_bytes + 1) * split_bytes
            yield from _read_range(row["path"], row["offset"], stop, max_block_bytes)

    zero = F.lit(0).cast("bigint")
    ranges_df = files_df.select(
        "path",
        F.explode(F.sequence(zero, F.col("length") - 1, F.lit(split_bytes))).alias(
            "start"
        ),
    )
    candidates_df = ranges_df.repartition(num_tasks, "path", "start").mapInArrow(
        scan_ranges, from_arrow_schema(CANDIDATE_SCHEMA)
    )
    offsets_df = _resolve_range_starts(
        files_df.select("path", zero.alias("offset")),
        materialize(candidates_df),
        max_ranges or 1,
    )
    return offsets_df.repartition(num_tasks, "path", "offset").mapInArrow(
        read_ranges, from_arrow_schema(RECORD_SCHEMA)
    )


def _resolve_range_starts(
    reached_df: DataFrame, candidates_df: DataFrame, max_ranges: int
) -> DataFrame:
    """Find the offset of the first real record in each range by pointer jumping.

    Each iteration doubles both the jump length and the number of offsets reached.
    """
    jumps_df = candidates_df.where(F.col("exit").isNotNull()).select(
        "path", "offset", "exit"
    )
    targets_df = reached_df.union(jumps_df.select("path", "exit")).distinct()
    jumps_df = jumps_df.join(targets_df, ["path", "offset"], "semi")
    for _ in range(math.ceil(math.log2(max_ranges))):
        jumps_df = materialize(jumps_df)
        reached_df = materialize(
            reached_df.union(
                reached_df.join(jumps_df, ["path", "offset"]).select("path", "exit")
            )
        )
        jumps_df = (
            jumps_df.toDF("path", "origin", "offset")
            .join(jumps_df, ["path", "offset"])
            .select("path", "origin", "exit")
        )
        jumps_df = jumps_df.toDF("path", "offset", "exit")
    return reached_df


def _find_candidate_offsets(path: str, start: int, stop: int) -> pa.RecordBatch:
    """Return the offsets in a byte range that parse as records.

    ``exit`` is the first offset beyond the range in a candidate's chain of successors, or null if the
    chain breaks or the file ends first.
    """
    successors, exits = {}, {}
    file, file_size, is_gzip = _open_archive(path)
    with file:
        magic = warc_records.GZIP_MAGIC if is_gzip else warc_records.MAGIC
        read_start = file.seek(max(start - len(warc_records.BLANK_LINE), 0))
        data = file.read(stop - read_start + len(magic) - 1)
        for match in re.compile(re.escape(magic)).finditer(data, start - read_start):
            # An uncompressed record follows a blank line. A blank line also ends a header, so no header is parsed twice.
            if (
                is_gzip
                or read_start + match.start() == 0
                or data.endswith(warc_records.BLANK_LINE, 0, match.start())
            ):
                offset = file.seek(read_start + match.start())
                with suppress(warc_records.CorruptRecordError):
                    warc_records.read(file, is_gzip)
                    successors[offset] = file.tell()
    for offset, successor in reversed(successors.items()):
        exits[offset] = (
            successor if stop <= successor < file_size else exits.get(successor)
        )
    columns = [
        [path] * len(successors),
        list(successors),
        list(successors.values()),
        [exits[key] for key in successors],
    ]
    return pa.record_batch(columns, CANDIDATE_SCHEMA)


def _read_range(
    path: str, offset: int, stop: int, max_block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of the records that start between a verified ``offset`` and ``stop`` (exclusive)."""
    rows, buffered_bytes = [], 0
    file, file_size, is_gzip = _open_archive(path)
    with file:
        file.seek(offset)
        while (offset := file.tell()) < min(stop, file_size):
            try:
                record = warc_records.read(file, is_gzip, max_block_bytes)
            except warc_records.CorruptRecordError as error:
                rows.append({"path": path, "offset": offset, "problem": str(error)})
                break
            payload = record.payload()
            rows.append(
                {
                    "path": path,
                    "offset": offset,
                    "record_type": record.fields.get("warc-type"),
                    "record_id": record.fields.get("warc-record-id"),
                    "url": record.fields.get("warc-target-uri"),
                    "fields": list(record.fields.items()),
                    "payload": payload,
                    "payload_digest": payload_digest(payload),
                }
            )
            if (buffered_bytes := buffered_bytes + len(payload)) >= OUTPUT_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def summarize_pages(records_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` per archived page.

    A revisit record takes the size and digest of the response it refers to. A corrupt archive raises an error.
    """
    corruption_error = F.raise_error(
        F.format_string("%s at byte %d: %s", "path", "offset", "problem")
    )
    pages = materialize(
        records_df.select(
            F.col("fields")[PAGE_ID_FIELD.lower()].try_cast("bigint").alias("page_id"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            "payload_digest",
            F.when(F.col("problem").isNull(), F.col("record_type"))
            .otherwise(corruption_error)
            .alias("record_type"),
            F.coalesce(F.col("fields")["warc-refers-to"], "record_id").alias("source"),
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    revisits_df = pages.where(is_revisit).select("page_id", "record_type", "source")
    responses_df = pages.where(~is_revisit)
    originals_df = (
        responses_df.join(revisits_df.select("source").distinct(), "source", "semi")
        .drop("record_type")
        .distinct()
    )
    resolved_df = skew.attach(
        revisits_df,
        originals_df.withColumnRenamed("page_id", "refers_to"),
        ["source"],
        "left",
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "source"
    )


def _resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Convert a Hadoop-style path to a PyArrow file system and a path within it."""
    scheme = urlsplit(path).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


def _open_archive(path: str) -> tuple[BinaryIO, int, bool]:
    """Open an archive and return the file, its size, and whether its records are gzipped."""
    file_system, file_path = _resolve_file_system(path)
    raw_file = file_system.open_input_file(file_path)
    return (
        io.BufferedReader(raw_file, 2**18),
        raw_file.size(),
        raw_file.read_at(3, 0) == warc_records.GZIP_MAGIC,
    )
