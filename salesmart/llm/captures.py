"""Write and assemble WARC captures: the request, response and metadata records of one fetch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.scratch import ScratchDir, materialize_result
from salesmart.llm.skew import salted_join
from salesmart.llm.warc import CRLF, format_record, write_records
from salesmart.operators.frames import union_by_name

ANSWER_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")
# Standard WARC profile for a revisit whose payload is stored in another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_fetches(
    fetches: DataFrame, path: str, *, min_revisit_bytes: int = 1000
) -> None:
    """Write a response, a request and a metadata record for each fetch to the new folder `path`.

    Each fetch has a `fetch_id`, `url`, `fetched_at`, the HTTP `request_head` and `response_head`, a
    binary `payload`, and `metadata` as `Name: value` lines. Payloads of at least
    `min_revisit_bytes` are deduplicated: the fetch with the largest id stores the payload, and the
    others become revisit records that reference it.

    A null payload, head or metadata is treated as empty, and a null url or timestamp is omitted.
    Null ids sort first. Duplicate rows produce duplicate records with the same ids. Empty input
    produces a folder with no records. Extra columns are ignored.
    """
    payload = F.coalesce("payload", F.lit(b""))
    fetched_at_utc = F.convert_timezone(
        None, F.lit("UTC"), F.col("fetched_at").cast("timestamp_ntz")
    )
    normalized_df = fetches.select(
        "fetch_id",
        "url",
        F.date_format(fetched_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        *(
            F.coalesce(c, F.lit("")).alias(c)
            for c in ("request_head", "response_head", "metadata")
        ),
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
        # Add a second hash because SHA-1 collisions can be crafted.
        F.xxhash64(payload).alias("second_hash"),
    ).withColumn("answer_id", _record_id("response"))
    payload_key = ["sha1", "second_hash"]
    payload_groups = (
        normalized_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy(*payload_key)
        .agg(
            F.max(F.struct("fetch_id", "answer_id", "url", "date")).alias("original"),
            F.count("*").alias("size"),
        )
    )
    with ScratchDir(fetches.sparkSession) as scratch:
        originals = scratch.store(payload_groups.filter("size > 1"))
        joined_df = salted_join(
            normalized_df, originals, payload_key, spread_by="answer_id", how="left"
        )
        write_records(joined_df, _format_fetch_records(), path)


def _record_id(record_type: str) -> Column:
    """Build a deterministic name-based UUID, so rewriting the same fetch yields the same id."""
    name = F.to_json(
        F.struct(F.lit(record_type).alias("role"), "fetch_id", "url", "date", "sha1")
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(F.md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _format_fetch_records() -> Column:
    is_revisit = F.col("original.answer_id") != F.col("answer_id")
    original = F.when(is_revisit, F.col("original"))
    common_headers = {"WARC-Date": F.col("date"), "WARC-Target-URI": F.col("url")}

    def format_http_head(col_name: str) -> Column:
        return F.concat(F.rtrim(col_name, F.lit(CRLF)), F.lit(2 * CRLF)).cast("binary")

    def format_companion(record_type: str, content_type: str, block: Column) -> Column:
        record_headers = {
            "WARC-Type": F.lit(record_type),
            "WARC-Record-ID": _record_id(record_type),
        }
        extra_headers = {
            "WARC-Concurrent-To": F.col("answer_id"),
            "Content-Type": F.lit(content_type),
        }
        return format_record(
            {**record_headers, **common_headers, **extra_headers}, block
        )

    response_headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("answer_id"),
        **common_headers,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": original["answer_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    return F.array(
        format_record(
            response_headers, F.concat(format_http_head("response_head"), body)
        ),
        format_companion(
            "request",
            "application/http; msgtype=request",
            format_http_head("request_head"),
        ),
        format_companion(
            "metadata", "application/warc-fields", F.col("metadata").cast("binary")
        ),
    )


def assemble_captures(records: DataFrame, *, records_per_row: int = 1000) -> DataFrame:
    """Return one nested row per capture: `capture_id`, `part`, `response`, `requests`, `metadata`.

    `records` must have `record_id`, `record_type` and `concurrent_to`, as returned by
    `read_records`. All input columns are nested, so drop unneeded ones first. A capture is a
    response, revisit or resource plus the request and metadata (companion) records linked to it by
    concurrent-to ids. Links are followed in both directions, transitively and across files. A
    record linked to several captures is assigned to the nearest, with ties broken by smallest id.

    An unmatched request or metadata record forms its own capture with a null response. Other
    record types and records with a null id are dropped. Responses are deduplicated, but duplicate
    companions are kept. Captures with more than `records_per_row` records are split into
    additional rows with `part` above 0. Empty input returns no rows.
    """
    record_type = F.col("record_type")
    is_valid = (
        record_type.isin(*ANSWER_TYPES, *COMPANION_TYPES)
        & F.col("record_id").isNotNull()
    )
    columns = (
        "record_id",
        "record_type",
        "concurrent_to",
        F.struct("*").alias("record"),
    )
    with ScratchDir(records.sparkSession) as scratch:
        valid_df = scratch.store(records.filter(is_valid).select(*columns))
        responses = valid_df.filter(record_type.isin(*ANSWER_TYPES)).selectExpr(
            "*", "record_id AS capture_id"
        )
        companions = valid_df.filter(record_type.isin(*COMPANION_TYPES))
        capture_ids = _resolve_capture_ids(responses, companions, scratch)
        capture_sizes = capture_ids.groupBy("capture_id").agg(
            F.count("*").alias("size")
        )
        oversized_df = scratch.store(
            capture_sizes.filter(F.col("size") > records_per_row)
        )
        assigned_df = companions.join(capture_ids, "record_id")
        with_size_df = salted_join(
            assigned_df, oversized_df, ["capture_id"], spread_by="record_id", how="left"
        )
        num_parts = F.coalesce(F.ceil(F.col("size") / records_per_row), F.lit(1))
        with_part_df = with_size_df.withColumn(
            "part", F.pmod(F.hash("record_id"), num_parts)
        ).drop("size")
        combined_df = with_part_df.unionByName(responses.withColumn("part", F.lit(0)))

        def collect_records(*record_types: str) -> Column:
            return F.sort_array(
                F.collect_list(F.when(record_type.isin(*record_types), F.col("record")))
            )

        captures = combined_df.groupBy("capture_id", "part").agg(
            F.get(collect_records(*ANSWER_TYPES), 0).alias("response"),
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
        return materialize_result(captures)


def _resolve_capture_ids(
    responses: DataFrame, companions: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Map each companion's `record_id` to a `capture_id` by breadth-first search from responses."""
    frontier = responses.select("record_id", "concurrent_to", "capture_id")
    pending_df = companions.select("record_id", "concurrent_to")
    referenced_id = F.explode("concurrent_to").alias("record_id")
    resolved_dfs = []
    while True:
        inbound_edges = pending_df.select(
            F.col("record_id").alias("namer"), referenced_id
        ).join(frontier, "record_id")
        candidates = frontier.select(referenced_id, "capture_id").union(
            inbound_edges.select("namer", "capture_id")
        )
        flagged_df = pending_df.withColumn("waits", F.lit(True))
        grouped = flagged_df.unionByName(candidates, allowMissingColumns=True).groupBy(
            "record_id"
        )
        aggregated_df = grouped.agg(
            *(F.min(c).alias(c) for c in ("concurrent_to", "capture_id", "waits"))
        )
        checkpoint_df = scratch.store(aggregated_df.filter("waits").drop("waits"))
        frontier = checkpoint_df.filter("capture_id IS NOT NULL")
        pending_df = checkpoint_df.filter("capture_id IS NULL").drop("capture_id")
        resolved_dfs.append(frontier)
        if pending_df.isEmpty() or frontier.isEmpty():
            unmatched_df = pending_df.withColumn("capture_id", F.col("record_id"))
            return union_by_name([*resolved_dfs, unmatched_df]).drop("concurrent_to")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an `original` column: the capture that stores a revisit's payload, otherwise null."""
    keyed_df = captures.withColumn("original_id", F.col("response.refers_to"))
    revisits = keyed_df.filter("original_id IS NOT NULL")
    revisit_counts = revisits.groupBy("original_id").agg(F.count("*").alias("size"))
    targets = captures.filter("part = 0").select(
        F.col("capture_id").alias("original_id"), F.struct("*").alias("original")
    )
    originals = materialize_result(revisit_counts.join(targets, "original_id", "left"))
    resolved_df = salted_join(
        revisits, originals, ["original_id"], spread_by="capture_id"
    )
    combined_df = resolved_df.unionByName(
        keyed_df.filter("original_id IS NULL"), allowMissingColumns=True
    )
    return combined_df.select(*captures.columns, "original")
