"""Read and write web pages as dictionary-compressed WARC archives."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, sha2, struct, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.llm.arrays import SLICE_BYTES, Batches, slices
from quayside.llm.documents import text_or_empty
from quayside.llm.grouping import add_group_aggregates
from quayside.llm.warc_format import (
    EMPTY_FRAME,
    END_OF_SECTION,
    build_dictionary_frame,
    build_page_record,
    read_archive,
    format_sha1_digest,
    train_dictionary,
)
from quayside.operators.joins import salted_lookup_join
from quayside.storage import change_suffix, escape_glob

ARCHIVE_SUFFIX = ".warc.zst"

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
    dictionary_bytes: int = 64 << 10,
    level: int = 3,
    archive_bytes: int = 256 << 20,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` rows as WARC files to a new ``output_dir``.

    The directory must not exist yet. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id is written as a response record and the others as
    revisit records that refer to it. Each archive embeds a dictionary trained on its first records,
    and every record is compressed independently. A task rolls over to a new archive after at most
    about ``archive_bytes`` of pages, so that any one archive fits in a reader's memory. A single
    page counts for at most ``SLICE_BYTES`` towards that limit.

    Null html is written as an empty payload, and a page without a URL gets a URN. Duplicate rows
    each produce a record, rows with a null id are dropped, and empty input produces no records.
    """
    valid_pages = pages.where(col("page_id").isNotNull()).select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html").cast("binary").alias("text"),
    )
    # Deduplicate on SHA-256. The WARC digests use SHA-1, which is vulnerable to crafted collisions.
    hashed = valid_pages.withColumn("content", unhex(sha2("text", 256)))
    aggregates = {
        "original": (F.max, struct("page_id", "url")),
        "n_pages": (F.sum, lit(1)),
    }
    grouped = add_group_aggregates(
        hashed, ["content"], "page_id", aggregates, col("n_pages") > 1
    )
    is_revisit = (col("original.page_id") != col("page_id")) & (
        octet_length("text") >= min_revisit_bytes
    )
    original = when(is_revisit, col("original")).alias("original")

    date = (
        (fetched_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    n_slices = max(archive_bytes // SLICE_BYTES, 1)
    compress = partial(
        _compress_pages,
        date=date,
        dictionary_bytes=dictionary_bytes,
        level=level,
        n_slices=n_slices,
    )
    frames = grouped.select("page_id", "url", "text", original).mapInArrow(
        compress, "data binary"
    )
    # Use the text writer because it copies bytes unchanged, commits only successful tasks and
    # supports every file system that Spark does. It requires a line separator, so pass an empty
    # skippable frame, which all readers ignore.
    writer = frames.select(col("data").cast("string")).write.option(
        "maxRecordsPerFile", n_slices
    )
    writer.text(output_dir, compression="none", lineSep=EMPTY_FRAME.decode("ascii"))
    change_suffix(pages.sparkSession, output_dir, ".txt", ARCHIVE_SUFFIX)


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``.warc.zst`` files in ``input_dir`` into a DataFrame with one row per record.

    Files are not split across tasks. The columns are ``record_id``, ``record_type``, ``page_id``,
    ``url``, ``date``, ``refers_to`` (the record id that a revisit references), ``payload_digest``
    and ``payload`` (responses only). The read fails if a payload does not match its SHA-1 digest.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", f"*{ARCHIVE_SUFFIX}"
    )
    files = reader.load(escape_glob(input_dir)).select("path", "content")
    return files.mapInArrow(_parse_archives, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``revisited`` struct with ``columns`` from the response that each revisit refers to."""
    responses = records.where(col("record_type") == "response").select(
        col("record_id").alias("source_id"), struct(*columns).alias("revisited")
    )
    is_revisit = col("record_type") == "revisit"
    revisits = records.where(is_revisit).withColumn("source_id", col("refers_to"))
    resolved = salted_lookup_join(
        revisits, responses.dropDuplicates(["source_id"]), ["source_id"], "record_id"
    )
    non_revisits = records.where(~is_revisit)
    return resolved.drop("source_id").unionByName(
        non_revisits, allowMissingColumns=True
    )


def _compress_pages(
    batches: Batches, date: str, dictionary_bytes: int, level: int, n_slices: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row of compressed frames per slice, starting an archive every ``n_slices`` rows."""
    for slice_index, batch in enumerate(slices(batches)):
        records, frames = [], []
        for page in batch.to_pylist():
            original = page["original"] and tuple(page["original"].values())
            records.append(
                build_page_record(
                    page["page_id"], page["url"], page["text"], date, original
                )
            )
        if slice_index % n_slices == 0:
            dictionary = train_dictionary(records, dictionary_bytes, level)
            compressor = zstandard.ZstdCompressor(
                level, dictionary, write_checksum=True
            )
            frames.append(build_dictionary_frame(dictionary))
        frames += map(compressor.compress, records)
        yield pa.record_batch({"data": [b"".join(frames)]})


def _parse_archives(batches: Batches) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for headers, block in read_archive(memoryview(content.as_buffer())):
                rows.append(_record_to_row(headers, block, path.as_py()))
                n_bytes += len(block)
                if n_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(headers: dict[str, str], block: bytes, path: str) -> dict:
    digest = headers.get("warc-payload-digest", "")
    payload = None
    if headers["warc-type"] == "response":
        payload = block.partition(END_OF_SECTION)[2]
        if digest.startswith("sha1:") and digest != format_sha1_digest(payload):
            raise ValueError(
                f"The payload of {headers['warc-record-id']} in {path} is damaged."
            )
    return {
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "url": headers.get("warc-target-uri"),
        "date": headers["warc-date"],
        "refers_to": headers.get("warc-refers-to"),
        "payload_digest": digest or None,
        "payload": payload,
    }
