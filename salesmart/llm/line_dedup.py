"""Corpus-wide deduplication of exact and near-duplicate lines."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import at_both_ends, with_component_min, node_degrees
from salesmart.llm.edit_candidates import (
    MAX_SHORT_LIST_SIZE,
    EditMatchConfig,
    select_candidate_lines,
    build_rare_gram_lists,
)
from salesmart.llm.linking import cluster_posting_lists, pairs_within_lists
from salesmart.llm.scratch import (
    HIGH_CARDINALITY_AGG_CONF,
    SMALL_ROW_GROUP_CONF,
    ScratchDir,
    configured,
    materialize_result,
)
from salesmart.llm.text import (
    LETTERS_AND_DIGITS,
    evaluate_once,
    document_key,
    normalise_text,
    unique_column_name,
)

# Code point range used to encode words for edit distance: all Unicode supplementary planes.
FIRST_SYMBOL, SYMBOLS = 0x10000, 0x100000


def dedup_lines(docs: DataFrame, *, min_similarity: float = 0.8) -> DataFrame:
    """Keep only the first occurrence, by `doc_id` and line number, in each cluster of similar lines.

    Text is split on line feeds, and lines are compared as lower-case words without punctuation.
    Exact duplicates always share a cluster. Other pairs are linked if their edit similarity,
    1 - (word-level edit distance / word count of the longer line), is at least `min_similarity`.
    Clusters are the connected components, identical to those of an all-pairs comparison.

    All rows and columns are returned, with duplicate lines removed from `text`. The counts
    `n_lines` and `n_removed` are added, overwriting any existing columns of those names. Lines
    without a letter or digit are retained. Null text stays null and has zero lines; text that loses
    all its lines becomes empty. Null ids sort first. Rows with the same id and text are treated as
    one document and get the same result. Long texts and lines are not truncated, and empty input
    returns no rows.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1.")
    config = EditMatchConfig(1 - Fraction(str(min_similarity)))
    with ScratchDir(docs.sparkSession) as scratch:
        with configured(docs.sparkSession, SMALL_ROW_GROUP_CONF):
            lines = scratch.store(_distinct_lines(docs))
        near_duplicates = _find_near_duplicate_lines(lines, config, scratch)
        with configured(docs.sparkSession, HIGH_CARDINALITY_AGG_CONF):
            retained_lines = materialize_result(
                _get_retained_line_numbers(lines, near_duplicates)
            )
    return _rebuild_documents(docs, retained_lines)


def _split_lines() -> Column:
    return F.split("text", "\n")


def _has_words(line: Column) -> Column:
    return line.rlike(f"[{LETTERS_AND_DIGITS}]")


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return one `node` per distinct normalised `line`, with its first `document` and `line_no`.

    Lines are deduplicated by a 128-bit digest. Partial aggregation emits one row per line per task,
    so a line that occurs in every document is not a hot key and is searched for only once.
    """
    keyed = docs.select(document_key().alias("document"), "text")
    exploded = keyed.select(
        "document", F.posexplode(_split_lines()).alias("line_no", "line")
    )
    line = F.col("line")
    trimmed = F.trim(
        F.when(line.contains("  "), F.regexp_replace(line, "  +", " ")).otherwise(line)
    )
    normalised = exploded.withColumn("line", normalise_text(line)).withColumn(
        "line", evaluate_once(trimmed)
    )
    hashed = normalised.filter(line != "").select(
        F.xxhash64(line).alias("digest_1"),
        F.xxhash64(F.lit(1), line).alias("digest_2"),
        F.struct("document.*", "line_no", "line").alias("occurrence"),
    )
    first_occurrences = hashed.groupBy("digest_1", "digest_2").agg(
        F.min("occurrence").alias("occurrence")
    )
    text = F.col("occurrence.line")
    n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
    return first_occurrences.select(
        F.monotonically_increasing_id().alias("node"),
        F.struct("occurrence.doc_id", "occurrence.content_hash").alias("document"),
        "occurrence.line_no",
        "occurrence.line",
        (n_spaces + 1).alias("n_words"),
    )


def _find_near_duplicate_lines(
    lines: DataFrame, config: EditMatchConfig, scratch: ScratchDir
) -> DataFrame:
    """Return `document` and `variant_no` for distinct lines that are not first in their cluster."""
    members = build_rare_gram_lists(lines, config, scratch)
    encoded_lines = scratch.store(
        _encode_candidate_lines(select_candidate_lines(lines, members, scratch))
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        nodes = scratch.store(node_degrees(pairs).join(encoded_lines, "node"))
        left = F.col("low_words")
        right = F.col("high_words")
        is_match = within_edit_distance(
            left, right, config.allowed_edits(F.length(left), F.length(right))
        )
        return (
            at_both_ends(pairs, nodes, "words").filter(is_match).select("low", "high")
        )

    # Most posting lists are so short that comparing all their pairs is cheaper than pruning.
    pairs = pairs_within_lists(
        members.filter(F.col("size") <= MAX_SHORT_LIST_SIZE), config.could_match
    )
    long_lists = members.filter(F.col("size") > MAX_SHORT_LIST_SIZE).drop("size")
    components = cluster_posting_lists(
        long_lists, config.could_match, verify_pairs, scratch, pairs
    )
    positions = encoded_lines.select(
        "node", F.struct("document", "line_no").alias("place")
    )
    with_positions = components.join(positions, "node")
    duplicates = with_component_min(with_positions, "place", scratch).filter(
        "place != least"
    )
    return duplicates.select(
        "place.document", F.col("place.line_no").alias("variant_no")
    )


def _encode_candidate_lines(candidates: DataFrame) -> DataFrame:
    """Encode the small set of candidate lines as `words`, with one character per word."""
    words = encode_words_as_chars(F.split("line", " ")).alias("words")
    return candidates.select("node", "document", "line_no", words)


def encode_words_as_chars(words: Column) -> Column:
    """Encode each word as one character so that Spark's Levenshtein distance counts word edits.

    Characters are derived from a hash, with a collision probability of about one in a million.
    """

    def to_hex_code_point(word: Column) -> Column:
        return F.lpad(F.hex(FIRST_SYMBOL + F.pmod(F.xxhash64(word), SYMBOLS)), 8, "0")

    return F.decode(
        F.unhex(F.array_join(F.transform(words, to_hex_code_point), "")), "UTF-32"
    )


def within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether the Levenshtein distance between two strings is at most `max_edits`."""
    # If one string contains the other, their edit distance is the difference in length.
    is_substring = F.contains(left, right) | F.contains(right, left)
    within_limit = F.call_function("levenshtein", left, right, max_edits) >= 0
    return F.when(
        is_substring, F.abs(F.length(left) - F.length(right)) <= max_edits
    ).otherwise(within_limit)


def _get_retained_line_numbers(
    lines: DataFrame, near_duplicates: DataFrame
) -> DataFrame:
    """Return the `kept` line numbers per `document`: the lines that are first in their cluster."""
    combined = lines.select("document", "line_no").unionByName(
        near_duplicates, allowMissingColumns=True
    )
    # A document's lines are spread across all tasks, so partial aggregation would not help.
    key_cols = ["doc_id", "content_hash"]
    grouped = (
        combined.select("document.*", "line_no", "variant_no")
        .repartition(*key_cols)
        .groupBy(*key_cols)
    )
    retained = F.array_except(F.collect_list("line_no"), F.collect_list("variant_no"))
    return grouped.agg(retained.alias("kept")).select(
        F.struct(*key_cols).alias("document"), "kept"
    )


def _rebuild_documents(docs: DataFrame, retained_lines: DataFrame) -> DataFrame:
    key_col, kept_col, lines_col = (
        unique_column_name(docs, name) for name in ("_document", "_kept", "_lines")
    )
    joined = docs.withColumn(key_col, document_key()).join(
        retained_lines.toDF(key_col, kept_col), key_col, "left"
    )
    retained_indices = F.coalesce(kept_col, F.array())
    other_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines_col) - 1), retained_indices
    )
    wordless_indices = F.filter(
        other_indices, lambda index: ~_has_words(F.get(lines_col, index))
    )
    n_lines = F.coalesce(F.array_size(lines_col), F.lit(0)).cast("long")
    output_columns = {
        "text": F.array_join(
            F.transform(kept_col, lambda index: F.get(lines_col, index)), "\n"
        ),
        "n_lines": n_lines,
        "n_removed": n_lines - F.coalesce(F.array_size(kept_col), F.lit(0)),
    }
    with_lines = joined.withColumn(lines_col, evaluate_once(_split_lines()))
    with_retained = with_lines.withColumn(
        kept_col, F.sort_array(F.concat(retained_indices, wordless_indices))
    )
    return with_retained.withColumns(output_columns).drop(key_col, kept_col, lines_col)
