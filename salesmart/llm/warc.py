"""Read and write web archive records in the WARC format (ISO 28500)."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.folders import find_paths, resolve_hadoop_path

CRLF = "\r\n"
GZIP_MAGIC = b"\x1f\x8b"
BATCH_BYTES = 4 << 20
MAX_HEADER_BYTES = 1 << 20
CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^Content-Length:[ \t]*(\d{1,9})[ \t]*\r?$")
HTTP_CONTENT_TYPE_PATTERN = re.compile(rb"(?im)^Content-Type:[ \t]*application/http")
BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
RAW_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_no": pa.int64(),
        "header": pa.binary(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)
RAW_RECORD_SCHEMA = "file string, record_no long, header binary, http_head binary, payload binary, problem string"


def format_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Serialize a WARC record to bytes, omitting null fields and escaping line breaks in values."""

    def format_field(name: str, value: Column) -> Column:
        escaped = F.replace(
            F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        )
        return F.concat(F.lit(f"{name}: "), escaped)

    all_fields = {**fields, "Content-Length": F.length(block).cast("string")}
    lines = (format_field(name, value) for name, value in all_fields.items())
    header = F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines, F.lit(CRLF))
    return F.concat(header.cast("binary"), block, F.lit(2 * CRLF.encode()))


def write_records(
    df: DataFrame, records: Column, path: str, rows_per_file: int = 5000
) -> None:
    """Write `.warc.gz` files to the new directory `path`, keeping each row's `records` together.

    Each record is a separate gzip member, as archive tools expect. Spark's text writer is used so
    that any file system is supported and task retries create no duplicates. That writer appends a
    line separator, so each row's trailing zero byte is stripped and written as the separator.
    """

    def compress(groups: pa.Array) -> pa.Array:
        return pa.array(
            [_gzip_members(group)[:-1] for group in groups.to_pylist()], pa.binary()
        )

    compressed = df.select(F.arrow_udf(compress, "binary")(records).cast("string"))
    compressed.write.option("maxRecordsPerFile", rows_per_file).text(
        path, "none", lineSep="\0"
    )
    spark = df.sparkSession
    for part_file in find_paths(spark, path, "part-*.txt"):
        fs, src_path = resolve_hadoop_path(spark, part_file)
        if not fs.rename(
            src_path,
            resolve_hadoop_path(spark, f"{part_file.removesuffix('.txt')}.warc.gz")[1],
        ):
            raise OSError(f"Could not rename {part_file}.")


def _gzip_members(records: list[bytes]) -> bytes:
    """Compress each record as a gzip member, ensuring that the output ends with a zero byte.

    A member ends with the high byte of its uncompressed size. If the final byte is nonzero, an
    empty member is appended.
    """
    data = b"".join(
        gzip.compress(record, compresslevel=1, mtime=0) for record in records
    )
    return data if data.endswith(b"\0") else data + gzip.compress(b"", mtime=0)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `path`, returning one row per record.

    Each file must be under 2 GB. HTTP messages are split into `http_head` and `payload`; any other
    block goes entirely into `payload`. A corrupt file yields the records before the corruption,
    followed by one row with the error message in `problem`.
    """
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    files = spark.read.load(path, "binaryFile", **options).select("path", "content")
    text_cols = {
        name: F.make_valid_utf8(F.col(name).cast("string"))
        for name in RAW_RECORD_ARROW_SCHEMA.names[2:4]
    }
    raw_records = files.mapInArrow(_parse_files, RAW_RECORD_SCHEMA).withColumns(
        text_cols
    )
    header = F.col("header")
    concurrent_ids = F.regexp_extract_all(
        header, F.lit(_field_pattern("WARC-Concurrent-To"))
    )
    return raw_records.select(
        "file",
        "record_no",
        header_field(header, "WARC-Type").alias("record_type"),
        header_field(header, "WARC-Record-ID").alias("record_id"),
        concurrent_ids.alias("concurrent_to"),
        header_field(header, "WARC-Refers-To").alias("refers_to"),
        header_field(header, "WARC-Target-URI").alias("target_uri"),
        header_field(header, "WARC-Date").try_cast("timestamp").alias("date"),
        header_field(header, "WARC-Payload-Digest").alias("declared_digest"),
        *RAW_RECORD_ARROW_SCHEMA.names[2:],
    )


def header_field(header: Column, name: str) -> Column:
    """Return the first value of the header field `name`, or null if it is missing."""
    return F.nullif(F.regexp_extract(header, _field_pattern(name), 1), F.lit(""))


def _field_pattern(name: str) -> str:
    return rf"(?dim)^{re.escape(name)}:[ \t]*([^\r\n]*[^\s])"


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            rows, buffered_bytes = [], 0
            for record_no, record in enumerate(_parse_records(content.as_py())):
                rows.append({"file": path, "record_no": record_no, **record})
                buffered_bytes += sum(map(len, record.values()))
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RAW_RECORD_ARROW_SCHEMA)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, RAW_RECORD_ARROW_SCHEMA)


def _parse_records(content: bytes) -> Iterator[dict[str, bytes | str]]:
    """Yield a file's records, delimited by Content-Length and decompressed one at a time."""
    stream = io.BytesIO(content)
    if content.startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while header := _read_next_header(stream):
            length_match = CONTENT_LENGTH_PATTERN.search(header)
            if not header.startswith(b"WARC/") or not length_match:
                raise ValueError("A record has no valid header")
            block = stream.read(int(length_match[1]))
            if len(block) < int(length_match[1]):
                raise ValueError("A record is cut off")
            if HTTP_CONTENT_TYPE_PATTERN.search(header):
                head_end, body_start = BLANK_LINE_PATTERN.search(block).span()
                yield {
                    "header": header,
                    "http_head": block[:head_end],
                    "payload": block[body_start:],
                }
            else:
                yield {"header": header, "payload": block}
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"problem": str(error)}


def _read_next_header(stream: BinaryIO) -> bytes:
    header = b""
    while len(header) < MAX_HEADER_BYTES and (
        line := stream.readline(MAX_HEADER_BYTES)
    ):
        if line.strip():
            header += line
        elif header:
            break
    return header
