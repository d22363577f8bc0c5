"""Read and write Zstandard-compressed WARC archives of pages on the executors."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    length,
    max_by,
    raise_error,
    regexp_extract,
    sha2,
    substring,
    when,
)

from airgrade.llm import warc_format
from airgrade.llm.batches import map_partitions, text_as_utf8
from airgrade.sources.filesystem import make_folder
from airgrade.sources.workspace import ScratchFolder, eager_shuffle_cleanup

MIN_REVISIT_BYTES = 1000
DICTIONARY_BYTES = 1 << 16
# The dictionary only affects archive size, so it is trained on the first bytes of a few pages.
DICTIONARY_PAGES = 1000
DICTIONARY_PAGE_BYTES = 1 << 13

RECORD_SCHEMA = """
    archive string, offset long, headers map<string, string>, http_headers map<string, string>,
    payload binary, payload_digest string, error string
"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = "<urn:airgrade:page:{}>"
_BATCH_BYTES = 8 << 20
_BATCH_RECORDS = 2000


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    return FileSystem.from_uri(uri.replace("s3a://", "s3://"))


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=")


def _build_page_record(page: dict, warc_date: str) -> bytes:
    """Serialize a page as a response record, or a duplicate as a revisit with only HTTP headers."""
    payload = page["text"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _RECORD_ID.format(
            uuid.uuid4() if page["id"] is None else page["id"]
        ),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": warc_format.labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if page.get("original_id") is not None:
        payload = b""
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _RECORD_ID.format(page["original_id"]),
            "WARC-Refers-To-Target-URI": _encode_target_uri(page["original_url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    block = warc_format.header_block("HTTP/1.1 200 OK", http_headers) + payload
    return warc_format.serialize_record(headers, block)


def _find_revisits(
    pages: DataFrame, min_bytes: int, scratch: ScratchFolder
) -> DataFrame:
    """Return pages that share a payload with a larger id, with the largest such id and its URL."""
    large_pages = scratch.keep(
        pages.filter(length("text") >= min_bytes).select("id", "url", "digest")
    )
    originals = large_pages.groupBy("digest").agg(
        F.max("id").alias("original_id"),
        max_by("url", "id").alias("original_url"),
        F.min("id").alias("smallest_id"),
    )
    # Heavily duplicated payloads skew the join, and Spark only splits skewed partitions if no
    # aggregate feeds the join directly, so materialize the aggregate first.
    duplicate_digests = scratch.keep(
        originals.filter(col("smallest_id") < col("original_id"))
    )
    duplicates = large_pages.join(duplicate_digests, "digest").filter(
        col("id") < col("original_id")
    )
    return duplicates.select("id", "digest", "original_id", "original_url").distinct()


def _train_dictionary(pages: DataFrame, warc_date: str) -> bytes | None:
    text_prefix = substring("text", 1, DICTIONARY_PAGE_BYTES).alias("text")
    sample = pages.select("id", "url", text_prefix).take(DICTIONARY_PAGES)
    records = [_build_page_record(page.asDict(), warc_date) for page in sample]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, records, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails when there are too few pages, and the dictionary is optional.
        return None


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one record per row of ``pages(page_id, url, html)`` into an empty folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response and the others as revisits. Null HTML becomes an empty payload and a
    null URL becomes ``about:blank``. Duplicate rows produce duplicate records, and a page with a
    null id is always a response. Each task writes one archive to a hidden temporary file and then
    renames it, so a retried task overwrites its own output.
    """
    spark = pages.sparkSession
    uri = make_folder(spark, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(col("page_id").alias("id"), "url", text_as_utf8("html"))
    pages = pages.withColumn("digest", sha2("text", 256))
    dictionary = _train_dictionary(pages, warc_date)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        compression_dict = dictionary and zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            dict_data=compression_dict, write_checksum=True
        )
        filesystem, root = _resolve_filesystem(uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path, buffer_size=1 << 20) as archive:
            archive.write(
                warc_format.dictionary_frame(dictionary) if dictionary else b""
            )
            for batch in chain([first_batch], batches):
                for page in batch.to_pylist():
                    archive.write(
                        compressor.compress(_build_page_record(page, warc_date))
                    )
        filename = f"pages-{TaskContext.get().partitionId():06d}.warc.zst"
        filesystem.move(temp_path, f"{root}/{filename}")
        yield [[filename]]

    with ScratchFolder(spark, "revisits") as scratch, eager_shuffle_cleanup(spark):
        revisits = scratch.keep(_find_revisits(pages, min_revisit_bytes, scratch))
        pages_with_revisits = pages.join(revisits, ["id", "digest"], "left").drop(
            "digest"
        )
        map_partitions(pages_with_revisits, write_partition, "archive string").count()


def read_archives(
    spark: SparkSession,
    folder: str,
    max_record_bytes: int = warc_format.MAX_RECORD_BYTES,
) -> DataFrame:
    """Read every ``*.warc.zst`` file under a folder into one ``RECORD_SCHEMA`` row per frame.

    Archives are streamed, so they can be of any size. A frame that cannot be decoded, or whose
    version, mandatory headers, length or digests are invalid, has an ``error`` and no payload.
    Header names are lowercased and ``payload_digest`` is the declared digest in hex.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for uri in chain.from_iterable(batch["uri"].to_pylist() for batch in batches):
            filesystem, path = _resolve_filesystem(uri)
            with io.BufferedReader(filesystem.open_input_file(path), 4 << 20) as stream:
                rows, buffered_bytes = [], 0
                for record in warc_format.read_records(stream, max_record_bytes):
                    rows.append((uri, *vars(record).values()))
                    buffered_bytes += len(record.payload or b"")
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                        yield list(zip(*rows))
                        rows, buffered_bytes = [], 0
                if rows:
                    yield list(zip(*rows))

    options = {"pathGlobFilter": "*.warc.zst", "recursiveFileLookup": "true"}
    files = spark.read.format("binaryFile").options(**options).load(folder)
    uris = files.select(col("_metadata.file_path").alias("uri"))
    return map_partitions(uris, read_partition, RECORD_SCHEMA)


def _parse_page_id(record_id: Column) -> Column:
    return regexp_extract(record_id, _RECORD_ID.format(r"(-?\d+)"), 1).try_cast("long")


def records_to_pages(records: DataFrame) -> DataFrame:
    """Convert records written by ``write_archives`` to pages. A corrupt record fails the job.

    A revisit has an empty ``payload`` but reports the payload size and digest of the record that it
    ``refers_to``.
    """
    headers, error = col("headers"), col("error")
    error_message = format_string("%s, byte %d: %s", "archive", "offset", error)
    valid_records = records.filter(
        when(error.isNull(), True).otherwise(raise_error(error_message))
    )
    content_length = col("http_headers")["content-length"].cast("long")
    is_revisit = headers["warc-type"] == "revisit"
    return valid_records.select(
        _parse_page_id(headers["warc-record-id"]).alias("page_id"),
        when(is_revisit, content_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        "payload_digest",
        headers["warc-type"].alias("record_type"),
        _parse_page_id(headers["warc-refers-to"]).alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
        "payload",
    )
