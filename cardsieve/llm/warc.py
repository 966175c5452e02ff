"""Write pages to WARC archives and read them back, tolerating corrupt records."""

import logging
import re
import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.errors import JobError
from cardsieve.llm import warc_format
from cardsieve.llm.frames import selective_join, map_batches, to_utf8_bytes
from cardsieve.session import stored
from cardsieve.sources import files

MAX_RECORD_BYTES = 256 << 20
EPOCH = "1970-01-01T00:00:00Z"
# Standard WARC profile URI for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 4 << 20
_SCAN_SCHEMA = (
    "archive string, start long, end long, problem string, headers map<string, string>,"
    " payload binary, payload_digest string"
)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and the path within it."""
    if not re.match(r"\w+:/", path):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", quote(path, safe=":/@")))


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"


def _serialize_page(page: dict, captured_at: str) -> bytes:
    payload = page["payload"]
    original_id = page["original_id"]
    digest = warc_format.sha1_base32(payload)
    is_revisit = original_id is not None
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": captured_at,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original_id, digest) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return warc_format.serialize_record(
        headers, http_headers.encode() + (b"" if is_revisit else payload)
    )


def _with_original_id(pages_df: DataFrame) -> DataFrame:
    """Add ``original_id``: the smallest page_id with the same payload, or null for that page."""
    hashed_df = pages_df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicates_df = (
        hashed_df.groupBy("content")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .filter(F.col("first_id") < F.col("last_id"))
    )
    joined_df = selective_join(
        hashed_df, stored(duplicates_df, "warc-originals"), ["content"], "left", 96
    )
    original_id = F.when(F.col("first_id") < F.col("page_id"), F.col("first_id"))
    return joined_df.select(*pages_df.columns, original_id.alias("original_id"))


def write_archives(
    pages_df: DataFrame, output_dir: str, captured_at: str = EPOCH
) -> DataFrame:
    """Write a gzipped record per row of (page_id, url, html); return (archive, records, bytes).

    Payloads are deduplicated: the smallest page_id is written as a response and the others as
    revisits that refer to it. Null html is treated as empty and a null url as ``about:blank``.
    A page without an ID is always a response. Duplicate rows each produce a record, and empty
    input produces no archives.

    ``output_dir`` must not exist. Each task streams one archive to a hidden temporary file and
    renames it on completion, so failed or retried tasks leave no partial or duplicate archives.
    """
    if files.exists(pages_df.sparkSession, output_dir):
        raise JobError(
            f"{output_dir} exists already; archives are written to a new folder."
        )
    output_dir = files.make_folder(pages_df.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]):
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        if (first_row := next(rows, None)) is None:
            return
        filesystem, dir_path = _resolve_filesystem(output_dir)
        filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_path = f"{dir_path}/_draft-{uuid.uuid4().hex}"
        num_records = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as out:
            for num_records, page in enumerate(chain([first_row], rows), 1):
                out.write(warc_format.gzip_member(_serialize_page(page, captured_at)))
            num_bytes = out.tell()
        filesystem.move(temp_path, f"{dir_path}/{filename}")
        yield [f"{output_dir}/{filename}"], [num_records], [num_bytes]

    url = F.make_valid_utf8(F.col("url").cast("string")).alias("url")
    records_df = _with_original_id(
        pages_df.select("page_id", url, to_utf8_bytes("html").alias("payload"))
    )
    return stored(
        map_batches(
            records_df, write_partition, "archive string, records long, bytes long"
        ),
        "warc",
    )


def _iter_scan_batches(
    archive: str, source: pa.NativeFile, max_record_bytes: int
) -> Iterator[list]:
    """Yield an archive's records and corrupt ranges in columnar batches of a few megabytes."""
    rows, buffered_bytes = [], 0
    for item in warc_format.recover_records(
        warc_format.ReadAheadFile(source), max_record_bytes
    ):
        if isinstance(item, warc_format.CorruptRange):
            logging.getLogger(__name__).warning(
                "Quarantined %s [%d, %d): %s", archive, *item
            )
            rows.append((archive, *item, None, None, None))
        else:
            payload = item.payload
            digest = warc_format.sha1_base32(payload)
            rows.append(
                (archive, item.start, item.end, None, item.headers, payload, digest)
            )
            buffered_bytes += len(payload)
        if buffered_bytes + 1024 * len(rows) > _BATCH_BYTES:
            yield list(zip(*rows))
            rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def scan_archives(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    stream: bool = True,
) -> DataFrame:
    """Read ``*.warc[.gz]`` files at ``path`` into one row per valid record or corrupt byte range.

    A valid record has a complete gzip member (if compressed), a version line, the required
    fields, a content length that ends at a blank line, and a matching digest. When validation
    fails, the reader resumes at the next valid member or version line to recover later records.
    The skipped range is logged and returned with the failure reason in ``problem``, as is any
    record larger than ``max_record_bytes``. Gzip members with multiple records have no size limit.

    Tasks stream files through Arrow filesystems and parse one record at a time. For storage that
    only Spark can access, pass ``stream=False`` to have Spark load each file into memory.
    """
    files_df = spark.read.load(path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")

    def scan_partition(batches: Iterator[pa.RecordBatch]):
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            if stream:
                filesystem, file_path = _resolve_filesystem(file["path"])
                source = filesystem.open_input_file(file_path)
            else:
                source = pa.BufferReader(file["content"])
            with source:
                yield from _iter_scan_batches(file["path"], source, max_record_bytes)

    columns = ["path"] if stream else ["path", "content"]
    return map_batches(files_df.select(*columns), scan_partition, _SCAN_SCHEMA)


def get_corrupt_ranges(scan_df: DataFrame) -> DataFrame:
    """Return the corrupt byte ranges from a scan as (archive, start, end, problem)."""
    return scan_df.filter(F.col("problem").isNotNull()).select(
        "archive", "start", "end", "problem"
    )


def build_page_index(scan_df: DataFrame) -> DataFrame:
    """Return one row per response or revisit, with the size and digest of its full payload.

    For a revisit, the size, digest and ``refers_to`` come from the referenced response. They are
    null if that response is missing.
    """
    headers = F.col("headers")
    records_df = stored(
        scan_df.filter(headers["warc-type"].isin("response", "revisit")).select(
            headers["page-id"].try_cast("long").alias("page_id"),
            headers["warc-type"].alias("record_type"),
            headers["warc-target-uri"].alias("url"),
            F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "response_id"
            ),
            F.length("payload").cast("long").alias("payload_bytes"),
            "payload_digest",
        ),
        "warc-records",
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    is_revisit = F.col("record_type") == "revisit"
    responses_df = records_df.filter(~is_revisit)
    originals_df = responses_df.select(
        "response_id", F.col("page_id").alias("refers_to"), *payload_cols
    )
    revisits_df = records_df.filter(is_revisit).drop(*payload_cols)
    referenced_df = originals_df.join(
        revisits_df.select("response_id").distinct(), "response_id"
    ).distinct()
    resolved_df = revisits_df.join(
        stored(referenced_df, "warc-revisited"), "response_id", "left"
    )
    pages_df = responses_df.unionByName(resolved_df, allowMissingColumns=True)
    return pages_df.select("page_id", *payload_cols, "record_type", "refers_to", "url")
