"""Write pages to WARC files, read WARC files, and group their records into captures.

Tasks stream the files through PyArrow filesystems, so an archive of any size only needs memory for one record.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    length,
    lit,
    sha2,
    sort_array,
    str_to_map,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cabledger.llm import corpus
from cabledger.llm.batches import BATCH_BYTES, split_batches_by_size
from cabledger.llm.groups import (
    checkpoint_rows,
    canonical_key_aggregate,
    salted_join,
    with_group_aggregates,
)
from cabledger.llm.warc_format import (
    encode_gzip_record,
    parse_records,
    payload_digest,
    split_http,
)
from cabledger.session import new_scratch_path
from cabledger.sources.folders import Folder

RECORD_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("target_uri", pa.string()),
        ("date", pa.string()),
        ("concurrent_to", pa.list_(pa.string())),
        ("refers_to", pa.string()),
        ("http_head", pa.string()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("declared_digest", pa.string()),
    ]
)

# Standard WARC profile for a revisit record with an unchanged payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARCHIVE_BYTES = 128 << 20
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
UNKNOWN_URI = "about:blank"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    date: str = UNKNOWN_DATE,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new directory; return each file's ``path``.

    Each page produces a response record with concurrent request and metadata records. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the largest id is written as a response and the rest as revisits of it.
    Null HTML is treated as empty, a missing URL defaults to ``about:blank``, and duplicate rows produce records with
    the same ids. Null ids rank last, extra columns are ignored, and empty input produces no archives.

    The file list is committed as Parquet under ``manifest`` in ``output_dir``. Read archives through this manifest,
    because a lost task may have left an orphan file.
    """
    spark = pages.sparkSession
    target = Folder(spark, output_dir)
    root = target.file_system.makeQualified(target.hadoop_path).toString()
    payload = corpus.text_or_empty("html").cast("binary")
    key = struct(
        col("page_id").alias("id"),
        xxhash64(corpus.text_or_empty("url"), payload).alias("variant"),
    )
    keyed_pages = pages.select(key.alias("key"), "url", payload.alias("payload"))
    dedup_candidates = keyed_pages.where(length("payload") >= min_revisit_bytes)
    # Deduplicate on SHA-256, because SHA-1 collisions can be constructed.
    digests = checkpoint_rows(
        dedup_candidates.select("key", unhex(sha2("payload", 256)).alias("digest"))
    )
    grouped = with_group_aggregates(
        digests, ["digest"], "key", first=canonical_key_aggregate(largest=True)
    )
    revisits = (
        grouped.select("key", col("first.key").alias("original"))
        .where("key != original")
        .distinct()
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = (
            _build_capture_records(page, date)
            for batch in split_batches_by_size(batches, "payload")
            for page in batch.to_pylist()
        )
        fs, fs_path = _resolve_filesystem(root)
        for first_capture in captures:
            filename = f"{uuid.uuid4().hex}.warc.gz"
            with fs.open_output_stream(
                f"{fs_path}/{filename}", compression=None, buffer_size=1 << 20
            ) as archive:
                bytes_written = archive.write(_build_warcinfo_record(filename, date))
                for capture in chain([first_capture], captures):
                    bytes_written += archive.write(capture)
                    if bytes_written >= archive_bytes:
                        break
            yield pa.record_batch(
                {"path": [f"{root}/{filename}"], "length": [bytes_written]}
            )

    target.make()
    pages_to_write = keyed_pages.join(checkpoint_rows(revisits), "key", "left")
    pages_to_write.mapInArrow(
        write_partition, "path string, length bigint"
    ).write.parquet(f"{root}/manifest")
    return spark.read.parquet(f"{root}/manifest")


def _record_id(kind: str, key: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {key}').urn}>"


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id("file", filename),
        "WARC-Date": date,
    }
    extra_headers = {
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return encode_gzip_record(
        headers | extra_headers, b"format: WARC File Format 1.1\r\n"
    )


def _build_capture_records(page: dict, date: str) -> bytes:
    """Encode the response (or revisit), request and metadata records for a page."""
    key, payload = page["key"], page["payload"]
    uri = quote(page["url"] or UNKNOWN_URI, safe=punctuation)
    capture_id = _record_id("capture", key)

    def build_record(
        record_type: str,
        record_id: str,
        content_type: str,
        block: bytes,
        extra_headers: dict[str, str],
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        return encode_gzip_record(
            {**headers, **extra_headers, "Content-Type": content_type}, block
        )

    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    record_type, block, payload_headers = (
        "response",
        http_head + payload,
        {"WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"},
    )
    if page["original"]:
        record_type, block = "revisit", http_head
        payload_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id("capture", page["original"]),
        }
    host, _, path = uri.partition("#")[0].partition("://")[2].partition("/")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    metadata = b"" if key["id"] is None else f"page-id: {key['id']}\r\n".encode()
    link_headers = {"WARC-Concurrent-To": capture_id}
    return (
        build_record(
            record_type,
            capture_id,
            "application/http; msgtype=response",
            block,
            payload_headers,
        )
        + build_record(
            "request",
            _record_id("request", key),
            "application/http; msgtype=request",
            request,
            link_headers,
        )
        + build_record(
            "metadata",
            _record_id("metadata", key),
            "application/warc-fields",
            metadata,
            link_headers,
        )
    )


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` and ``length`` of files matching a glob pattern, for archives without a manifest."""
    files = spark.read.format("binaryFile").load(pattern)
    return files.select("path", "length")


def read_records(archives: DataFrame) -> DataFrame:
    """Read the plain or gzipped files in the ``path`` column into one row per record, using one task per file.

    ``payload`` is the content block without any ``http_head``. ``payload_bytes`` and ``payload_digest`` are computed
    from it, while ``declared_digest`` comes from the record header. Corrupt or truncated files raise an error.
    """
    paths = archives.select("path")
    return paths.repartition(max(paths.count(), 1)).mapInArrow(
        _read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow filesystem and a path within it."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{quote(rest, safe='/:@')}"
    )


def _read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        for record_index, (headers, block) in enumerate(_read_file(path)):
            rows.append(_record_to_row(path, record_index, headers, block))
            buffered_bytes += len(block)
            if buffered_bytes >= BATCH_BYTES or len(rows) >= 10_000:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(RECORD_SCHEMA))
                )
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(RECORD_SCHEMA)))


def _read_file(path: str) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    fs, fs_path = _resolve_filesystem(path)
    try:
        with io.BufferedReader(fs.open_input_stream(fs_path), 1 << 20) as stream:
            yield from parse_records(stream)
    except (OSError, ValueError) as error:
        error.add_note(f"while reading {path}")
        raise


def _record_to_row(
    path: str, record_index: int, headers: dict[str, list[str]], block: bytes
) -> tuple:
    first_values = {name: values[0] for name, values in headers.items()}
    is_http = (
        first_values.get("content-type", "").lower().startswith("application/http")
    )
    http_head, payload = split_http(block) if is_http else (None, block)
    return (
        path,
        first_values.get("warc-record-id") or f"{path}#{record_index}",
        first_values.get("warc-type", "").lower(),
        first_values.get("warc-target-uri"),
        first_values.get("warc-date"),
        headers.get("warc-concurrent-to", []),
        first_values.get("warc-refers-to"),
        http_head,
        payload,
        len(payload),
        payload_digest(payload),
        first_values.get("warc-payload-digest"),
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per ``capture_id``, with its ``response`` (or revisit) and ``requests`` and ``metadata`` arrays.

    Records are joined on ``concurrent_to`` in either direction, including across files. Nested records retain all
    input columns, so drop payloads beforehand if they are not needed. Records are deduplicated by record id.
    Requests and metadata without a matching response are returned with a null ``response``.
    """
    is_response = col("record_type").isin("response", "revisit", "resource")
    is_auxiliary = col("record_type").isin("request", "metadata")
    nested = records.select("record_id", "record_type", struct("*").alias("record"))
    checkpointed = checkpoint_rows(nested.where(is_response | is_auxiliary))

    references = checkpointed.select(
        "record_id", "record_type", explode("record.concurrent_to").alias("other")
    )
    links = references.select(
        when(is_response, col("record_id")).otherwise(col("other")).alias("capture_id"),
        when(is_response, col("other")).otherwise(col("record_id")).alias("record_id"),
    )
    auxiliary_records = (
        checkpointed.where(is_auxiliary)
        .dropDuplicates(["record_id"])
        .join(links, "record_id", "left")
    )

    def collect_records(record_type: str) -> Column:
        return sort_array(
            collect_set(when(col("record_type") == record_type, col("record")))
        )

    auxiliary_by_capture = auxiliary_records.groupBy(
        coalesce("capture_id", "record_id").alias("capture_id")
    ).agg(
        collect_records("request").alias("requests"),
        collect_records("metadata").alias("metadata"),
    )
    responses = checkpointed.where(is_response).selectExpr(
        "record_id AS capture_id", "record AS response"
    )
    captures = responses.dropDuplicates(["capture_id"]).join(
        auxiliary_by_capture, "capture_id", "full"
    )
    return captures.withColumns(
        {name: coalesce(name, array()) for name in ("requests", "metadata")}
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC; return each page's payload size, digest and, for revisits, original page id."""
    records = read_records(
        write_archives(corpus.pages(spark, data_dir), new_scratch_path(spark, "warc"))
    )
    fields = str_to_map(col("payload").cast("string"), lit("\r\n"), lit(": "))
    metadata_page_id = when(
        col("record_type") == "metadata", fields["page-id"].cast("long")
    ).alias("noted_id")
    columns = [
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        metadata_page_id,
    ]
    captures = assemble_captures(records.select(*columns))
    pages = checkpoint_rows(
        captures.select(get("metadata.noted_id", 0).alias("page_id"), "response.*")
    )
    responses = pages.where(col("record_type") == "response")
    originals = responses.selectExpr(
        "record_id AS refers_to",
        "page_id AS original",
        "payload_bytes",
        "payload_digest",
    )
    revisits = pages.where(col("record_type") == "revisit").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_revisits = salted_join(
        revisits, originals, "refers_to", "record_id", "left"
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original").alias("refers_to"),
    )
