"""Index-based reader and writer for WARC web archives.

The index stores the file, offset, length, URL and digest of every record. Callers filter it with
ordinary DataFrame operations; the selected byte ranges are then sorted and coalesced, so nearby
records share a single read and the rest are skipped. Tasks access the archives through ``pyarrow.fs``.
"""

from __future__ import annotations

import hashlib
import itertools
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, floor, lit, sha2, struct

from fraudsieve.llm import warc_records
from fraudsieve.llm.frames import (
    Columns,
    make_batch_builder,
    iter_chunks,
    join_salted,
    materialize,
    with_group_leader,
)
from fraudsieve.llm.warc_records import RESPONSE, REVISIT, Record
from fraudsieve.runtime import get_target_parallelism
from fraudsieve.sources.files import Files

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
GZIP_LEVEL = 4
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 2 << 20

INDEX_SCHEMA = "file string, offset long, length long, page_id long, url string, digest string, record_type string"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary, file string, offset long, length long"
)


def _locate(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe="/:@") if ":/" in path else path)


def _mark_duplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add an ``original`` column linking each duplicate payload to its canonical page. Only digests are compared."""
    captures = pages.filter(F.length("payload") >= min_bytes).select(
        "page_id", "url", "digest"
    )
    rank = struct(col("page_id").isNull().alias("unnamed"), "page_id", "url")
    ranked = with_group_leader(
        materialize(captures, "digests"), ["digest"], rank, ["page_id", "url"]
    )
    revisits = ranked.filter(~col("page_id").eqNullSafe(col("leader.page_id"))).select(
        struct("page_id", "digest").alias("capture"),
        col("leader").dropFields("unnamed").alias("original"),
    )
    keyed_pages = pages.withColumn("capture", struct("page_id", "digest"))
    return keyed_pages.join(
        materialize(revisits.distinct(), "revisits"), "capture", "left"
    ).drop("capture")


def _write_files(
    pages: Iterator[dict], folder: str, date: str, file_bytes: int
) -> Iterator[tuple]:
    """Write archives and yield their index rows. File names are unique to each task attempt."""
    fs, fs_path = _locate(folder)
    for first_page in pages:
        name = f"{uuid.uuid4().hex}.warc.gz"
        with fs.open_output_stream(
            f"{fs_path}/{name}.open", compression=None, buffer_size=1 << 20
        ) as archive:
            offset = 0
            for page in itertools.chain([first_page], pages):
                member = warc_records.encode(**page, date=date, level=GZIP_LEVEL)
                archive.write(member)
                record_type = REVISIT if page["original"] else RESPONSE
                yield name, offset, len(member), page["page_id"], page["url"], page[
                    "digest"
                ], record_type
                offset += len(member)
                if offset >= file_bytes:
                    break
        fs.move(f"{fs_path}/{name}.open", f"{fs_path}/{name}")


def _to_record_batches(
    rows: Iterator[tuple], build_batch: Callable[[Columns], pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(itertools.islice(rows, 10_000)):
        yield build_batch(list(zip(*batch_rows)))


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: all rows with the smallest id (nulls last)
    are written as responses and the rest as revisits. Null html becomes an empty payload, spaces and
    control characters in URLs are percent-encoded in the record, and other columns are ignored.
    The index is committed last and references only files written by successful tasks.
    Pages are never truncated. Empty input produces an empty index and no archives.
    """
    spark = pages.sparkSession
    if Files(spark).exists(f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds archives")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    build_batch = make_batch_builder(INDEX_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, fs_path = _locate(f"{folder}/archives")
        fs.create_dir(fs_path)
        rows = (
            page
            for chunk in iter_chunks(batches, "payload")
            for page in chunk.to_pylist()
        )
        return _to_record_batches(
            _write_files(rows, f"{folder}/archives", date, file_bytes), build_batch
        )

    _mark_duplicate_payloads(captures, min_revisit_bytes).mapInArrow(
        write_partition, INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index written by ``write_archives``. Stored paths are relative, so the folder can be moved."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    return index.withColumn(
        "file", concat(lit(posixpath.join(folder, "archives/")), "file")
    )


def index_archives(files: DataFrame) -> DataFrame:
    """Index the ``.warc.gz`` files in the ``file`` column, including third-party ones. Fails on truncated files."""
    build_batch = make_batch_builder(INDEX_SCHEMA)

    def iter_entries(path: str) -> Iterator[tuple]:
        fs, fs_path = _locate(path)
        with fs.open_input_stream(fs_path, compression=None) as stream:
            for offset, length, record in warc_records.scan_records(stream):
                yield path, offset, length, record.page_id, record.url, _digest(
                    record
                ), record.record_type

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["file"].to_pylist())
        return _to_record_batches(
            (entry for path in paths for entry in iter_entries(path)), build_batch
        )

    file_paths = (
        files.select("file")
        .dropna()
        .repartition(get_target_parallelism(files.sparkSession), "file")
    )
    return file_paths.mapInArrow(index_partition, INDEX_SCHEMA)


def _digest(record: Record) -> str | None:
    return (
        record.stated_digest
        if record.payload is None
        else hashlib.sha256(record.payload).hexdigest()
    )


def coalesce_ranges(
    ranges: Iterable[tuple[str, int, int]],
    max_gap: int = MAX_GAP_BYTES,
    max_bytes: int = MAX_READ_BYTES,
) -> Iterator[list[tuple[str, int, int]]]:
    """Group sorted (file, offset, length) ranges into reads with no gap larger than ``max_gap`` bytes."""
    group: list[tuple[str, int, int]] = []
    for file, offset, length in ranges:
        if group:
            (group_file, start, _), end = group[0], sum(group[-1][1:])
            if (
                file != group_file
                or offset - end > max_gap
                or offset + length - start > max_bytes
            ):
                yield group
                group = []
        group.append((file, offset, length))
    if group:
        yield group


def _read_ranges(
    ranges: Iterable[tuple[str, int, int]], max_gap: int
) -> Iterator[list[tuple]]:
    for file, groups in itertools.groupby(
        coalesce_ranges(ranges, max_gap), lambda group: group[0][0]
    ):
        fs, fs_path = _locate(file)
        with fs.open_input_file(fs_path) as archive:
            for group in groups:
                start = group[0][1]
                data = memoryview(archive.read_at(sum(group[-1][1:]) - start, start))
                rows = []
                for _, offset, length in group:
                    record = Record.decode(
                        data[offset - start : offset - start + length]
                    )
                    digest = _digest(record)
                    if record.stated_digest not in (None, digest):
                        raise ValueError(
                            f"The payload at byte {offset} of {file} does not match its digest"
                        )
                    metadata = (
                        record.page_id,
                        record.url,
                        record.record_type,
                        record.refers_to,
                    )
                    rows.append(
                        (
                            *metadata,
                            record.stated_bytes,
                            digest,
                            record.payload,
                            file,
                            offset,
                            length,
                        )
                    )
                yield rows


def read_records(index_rows: DataFrame, max_gap: int = MAX_GAP_BYTES) -> DataFrame:
    """Read the record for each index row and verify its payload against its digest.

    Large archives are split across tasks by offset. Revisit records include the size and digest of the
    original payload, but the payload itself is null until ``resolve_revisits`` fetches it.
    """
    build_batch = make_batch_builder(RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = (
            entry
            for batch in batches
            for entry in zip(*(column.to_pylist() for column in batch.columns))
        )
        return (build_batch(list(zip(*rows))) for rows in _read_ranges(ranges, max_gap))

    offset_bucket = floor(col("offset") / MAX_READ_BYTES)
    partitioned = index_rows.select("file", "offset", "length").repartition(
        get_target_parallelism(index_rows.sparkSession), "file", offset_bucket
    )
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, index: DataFrame) -> DataFrame:
    """Fill in revisit payloads. Each distinct payload is read once, from a response with the same digest."""
    records = materialize(records, "records")
    revisits = records.filter(col("record_type") == REVISIT).drop("payload")
    revisit_digests = revisits.select(col("payload_digest").alias("digest")).distinct()
    responses_by_digest = index.filter(col("record_type") == RESPONSE).groupBy("digest")
    locations = responses_by_digest.agg(
        F.min(struct("file", "offset", "length")).alias("at")
    ).join(revisit_digests, "digest")
    payloads = read_records(locations.select("at.*")).select(
        "payload_digest", "payload"
    )
    resolved = join_salted(
        revisits, payloads, ["payload_digest"], ["file", "offset"], "left"
    )
    return records.filter(col("record_type") != REVISIT).unionByName(resolved)
