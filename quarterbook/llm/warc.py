"""Write web pages to WARC archives, and read archives with segmented records reassembled.

I/O uses Spark's built-in writer and reader, so archives can be stored on any filesystem Spark supports and
task retries leave no orphaned files. Each record is a separate gzip member, as other WARC tools expect.
"""

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    length,
    lit,
    md5,
    regexp_replace,
    sequence,
    sha1,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from quarterbook.llm import warc_format
from quarterbook.llm.arrays import records
from quarterbook.llm.texts import Columns, map_batches
from quarterbook.operators.frames import salted_join
from quarterbook.sources import files
from quarterbook.sources.scratch import spill

MIN_REVISIT_BYTES = 1000
SEGMENT_BYTES = 16 * 2**10
CHUNK_BYTES = 4 * 2**10
ARCHIVE_BYTES = 128 * 2**20

_ROWS_PER_BATCH = 256
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "content_type": "content-type",
    "refers_to_record": "warc-refers-to",
    "page_id": "page-id",
    "refers_to": "refers-to-page-id",
    "segment_number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    segment_bytes: int = SEGMENT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``*.warc.gz`` in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id becomes the
    response record, and all others, including duplicates of that row, become revisit records. Null html is
    treated as an empty payload, and null ids sort first. Blocks larger than ``segment_bytes`` are split into
    continuation records, which may span files, so the total block size per file never exceeds ``archive_bytes``.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            formatted = (
                record
                for row in records([batch])
                for record in _format_capture(row, warc_date, segment_bytes)
            )
            yield {"line": [_to_gzip_line(record) for record in formatted]}

    lines = map_batches(
        _build_captures(pages, min_revisit_bytes), serialize, "line binary"
    )
    writer = lines.select(col("line").cast("string")).write
    writer.option("maxRecordsPerFile", max(archive_bytes // segment_bytes, 1)).text(
        output_dir, "none", lineSep="\0"
    )
    for name in files.list_matching_names(pages.sparkSession, output_dir, "part-*.txt"):
        part_path = files.child(output_dir, name)
        files.rename(
            pages.sparkSession, part_path, part_path.removesuffix(".txt") + ".warc.gz"
        )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files in a directory, returning one row per logical record.

    Each file is read in full by a single task. Only segmented records are shuffled: they are grouped by origin id
    across files, sorted by segment number, and validated against the declared total length. ``payload`` is the
    block without HTTP headers or chunked encoding. Revisit records have no payload; their ``payload_bytes`` and
    ``payload_digest`` come from their headers. Digests are hex-encoded SHA-1, even if stored as base32.
    Corrupt data is reported in the record's ``problem`` column rather than raised or dropped. A segment without
    an origin id and the unreadable remainder of a file are each reported in a separate row.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    unsegmented = _parse_archives(archives, segmented=False).withColumn(
        "segments", lit(1)
    )
    records_df = _with_payloads(
        unsegmented.unionByName(
            _reassemble_segments(_parse_archives(archives, segmented=True))
        )
    )
    declared_digest = col("stated_digest")
    is_revisit = col("record_type") == "revisit"
    with_digest = records_df.withColumn(
        "payload_digest", when(is_revisit, declared_digest).otherwise(sha1("payload"))
    )
    return with_digest.select(
        col("page_id").try_cast("long"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("refers_to").try_cast("long"),
        *["record_id", "refers_to_record", "url", "archive", "segments", "payload"],
        coalesce(
            "problem", when(col("payload_digest") != declared_digest, "wrong digest")
        ).alias("problem"),
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Fill each revisit's ``payload`` in the output of ``read_archives`` from the referenced response, if present."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records_df.filter(~is_revisit)
    payloads = non_revisits.groupBy(col("record_id").alias("refers_to_record")).agg(
        F.max("payload").alias("payload")
    )
    revisits = records_df.filter(is_revisit).drop("payload")
    return non_revisits.unionByName(
        salted_join(
            revisits, payloads, "refers_to_record", spread_by="record_id", how="left"
        )
    )


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one row per page: either a response with its payload or a revisit referencing the original page.

    Identical payloads are deduplicated map-side, so each is shuffled at most once per task.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    page = struct(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").alias("url"),
    )
    hashed_pages = pages.select(
        page.alias("page"), payload.alias("payload")
    ).withColumns(
        {
            "content": unhex(sha2("payload", 256)),
            "size": length("payload"),
            "digest": sha1("payload"),
        }
    )
    should_dedupe = col("size") >= min_revisit_bytes
    row_count = count("*").alias("rows")

    grouped = hashed_pages.groupBy(
        "content", "size", "digest", when(~should_dedupe, col("page")).alias("own_page")
    )
    responses = grouped.agg(
        F.max("page").alias("page"), any_value("payload").alias("payload"), row_count
    ).withColumn(
        "copy", explode(sequence(lit(1), when(should_dedupe, 1).otherwise(col("rows"))))
    )
    visits = spill(
        hashed_pages.filter(should_dedupe)
        .groupBy("content", "size", "digest", "page")
        .agg(row_count)
    )
    originals = visits.groupBy("content").agg(
        F.max("page").alias("original"), F.sum("rows").alias("visits")
    )
    revisits = (
        salted_join(visits, originals.filter("visits > 1"), "content", spread_by="page")
        .withColumn("copy", explode(sequence(lit(1), "rows")))
        .filter("page != original OR copy > 1")
        .withColumn("original_id", _build_record_id(col("original"), lit(1)))
    )
    captures = responses.unionByName(revisits, allowMissingColumns=True)
    record_id = _build_record_id(col("page"), col("copy")).alias("record_id")
    return captures.select(
        record_id, "page", "size", "digest", "payload", "original", "original_id"
    )


def _build_record_id(page: Column, copy_number: Column) -> Column:
    """Build a deterministic, name-based UUID, so any task can derive the record id of any page."""
    name_hash = md5(concat_ws(" ", to_json(page), "digest", copy_number))
    return regexp_replace(
        name_hash, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_capture(
    capture: dict, warc_date: str, segment_bytes: int
) -> Iterator[bytes]:
    original = capture["original"]
    http_headers = {"Content-Type": "text/html; charset=utf-8"}
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": warc_format.sanitize_header_uri(capture["page"]["url"]),
        "WARC-Payload-Digest": f"sha1:{capture['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": capture["page"]["page_id"],
    }
    if original:
        http_headers["Content-Length"] = capture["size"]
        warc_headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": capture["original_id"],
            "WARC-Refers-To-Target-URI": warc_format.sanitize_header_uri(
                original["url"]
            ),
            "WARC-Refers-To-Date": warc_date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original["page_id"],
        }
    block = warc_format.format_response(http_headers, capture["payload"], CHUNK_BYTES)
    return warc_format.format_records(warc_headers, block, segment_bytes)


def _to_gzip_line(record: bytes) -> bytes:
    """Compress a record as a gzip member and strip the last byte, which the text writer restores as the line separator.

    That byte is the most significant byte of the uncompressed size, so it is zero for records under 16 MiB.
    For larger records, an empty member is appended to supply the trailing zero.
    """
    member = gzip.compress(record, compresslevel=3, mtime=0)
    return (member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1]


def _parse_archives(archives: DataFrame, segmented: bool) -> DataFrame:
    """Parse segments with an origin id if ``segmented`` is true, and all other records otherwise.

    Reading the files twice is cheaper than shuffling every block.
    """
    column_names = [
        "archive",
        *_HEADER_COLUMNS,
        "stated_digest",
        "origin_id",
        "problem",
    ]

    def iter_matching_rows(path: str, content: bytes) -> Iterator[tuple]:
        try:
            for headers, block in warc_format.parse_records(content):
                origin_id, problem = _get_segment_origin(headers)
                if (origin_id is not None) == segmented:
                    digest = warc_format.parse_sha1_digest(
                        headers.get("warc-payload-digest")
                    )
                    yield path, *map(
                        headers.get, _HEADER_COLUMNS.values()
                    ), digest, origin_id, problem, block
        except warc_format.MalformedRecordError as error:
            if not segmented:
                yield path, *[None] * (len(column_names) - 2), str(error), None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for archive in records(batches, step=1):
            rows = iter_matching_rows(archive["path"], archive["content"])
            while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
                yield dict(
                    zip(
                        [*column_names, "block"],
                        zip(*batch_rows, strict=True),
                        strict=True,
                    )
                )

    schema = ", ".join(f"{name} string" for name in column_names) + ", block binary"
    return map_batches(archives.select("path", "content"), parse, schema)


def _get_segment_origin(headers: dict[str, str]) -> tuple[str | None, str | None]:
    """Return ``(origin_id, None)`` for a segment, or ``(None, problem)`` if its origin id is missing.

    Unsegmented records return ``(None, None)``.
    """
    is_continuation = headers.get("warc-type") == "continuation"
    if not is_continuation and "warc-segment-number" not in headers:
        return None, None
    origin_id = headers.get(
        "warc-segment-origin-id" if is_continuation else "warc-record-id"
    )
    return (origin_id, None) if origin_id else (None, "segment without an origin")


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble segments into one row per origin id, keeping the first segment's headers.

    Segments are deduplicated map-side, so group size is bounded by record size regardless of the number of copies.
    """
    is_continuation = col("record_type").eqNullSafe("continuation")
    part = struct(col("segment_number").try_cast("int").alias("number"), "block")
    metadata_columns = [
        name
        for name in segments.columns
        if name not in ("record_id", "problem", "block")
    ]
    grouped = segments.groupBy(col("origin_id").alias("record_id")).agg(
        F.min(when(~is_continuation, struct(*metadata_columns))).alias("first"),
        sort_array(collect_set(part)).alias("parts"),
        F.max(col("total_length").try_cast("long")).alias("stated_length"),
    )
    assembled = grouped.withColumn(
        "block", array_join(col("parts.block").cast("array<string>"), "").cast("binary")
    )
    is_contiguous = col("parts.number") == sequence(lit(1), F.size("parts"))
    problem = (
        when(~is_contiguous | col("first").isNull(), "segments missing or in conflict")
        .when(col("stated_length").isNull(), "last segment missing")
        .when(col("stated_length") != length("block"), "wrong total length")
    )
    return assembled.select(
        "record_id",
        "first.*",
        problem.alias("problem"),
        "block",
        F.size("parts").alias("segments"),
    )


def _with_payloads(records_df: DataFrame) -> DataFrame:
    metadata = records_df.drop("problem", "block")
    column_names = metadata.columns
    schema = (
        f"{metadata.schema.toDDL()}, payload binary, payload_bytes long, problem string"
    )

    def extract_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in filter(len, batches):
            rows = records(
                [batch.select(["record_type", "content_type", "problem", "block"])]
            )
            payloads, sizes, problems = zip(
                *(_extract_payload(**row) for row in rows), strict=True
            )
            passthrough = {name: batch[name] for name in column_names}
            yield {
                **passthrough,
                "payload": payloads,
                "payload_bytes": sizes,
                "problem": problems,
            }

    return map_batches(records_df, extract_payloads, schema)


def _extract_payload(
    record_type: str | None,
    content_type: str | None,
    problem: str | None,
    block: bytes | None,
) -> tuple[bytes | None, int | None, str | None]:
    """Return a record's payload, payload size and error message, if any."""
    if problem:
        return None, None, problem
    try:
        is_http = (content_type or "").lower().startswith("application/http")
        http_headers, payload = (
            warc_format.parse_message(block) if is_http else ({}, block)
        )
    except warc_format.MalformedRecordError as error:
        return None, None, str(error)
    if record_type == "revisit":
        size = http_headers.get("content-length", "")
        return None, int(size) if size.isdecimal() and len(size) < 19 else None, None
    return payload, len(payload), None
