"""I-Match fingerprints: hashes of a document's mid-frequency terms.

Based on Chowdhury et al., "Collection Statistics for Fast Duplicate Document Detection" (2002), and
Kolcz et al., "Improved Robustness of Signature-Based Near-Replica Detection via Lexicon
Randomization" (2004).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.scratch import materialize_result
from salesmart.llm.skew import salted_join
from salesmart.llm.text import evaluate_once, normalise_text, split_terms, text_or_empty

SEPARATOR = "-"
SIGNATURE_DIGITS = 16
BYTES_PER_BROADCAST_ROW = 64
# Three subsets of each size from 1/8 to 1/1024 of the lexicon, so that for a document of any
# length some subsets contain only a few of its terms.
SUBSET_HALVINGS = (3, 4, 5, 6, 7, 8, 9, 10) * 3


def build_lexicon(
    docs: DataFrame, *, min_idf: float = 3.0, max_idf: float = 7.0
) -> DataFrame:
    """Return the terms whose `idf`, ln(total rows / `documents`), is within the given range.

    The defaults exclude terms in more than 1 in 20 documents, which are uninformative, and in fewer
    than 1 in 1,100, which are often noise. All rows are counted, including duplicates and nulls.
    """
    distinct_terms = F.array_distinct(split_terms(normalise_text(text_or_empty())))
    doc_frequencies = (
        docs.select(F.explode(distinct_terms).alias("term")).groupBy("term").count()
    )
    idf = F.ln(F.lit(docs.count()) / F.col("count")).alias("idf")
    term_stats = doc_frequencies.select("term", F.col("count").alias("documents"), idf)
    return materialize_result(term_stats.filter(F.col("idf").between(min_idf, max_idf)))


def fingerprint_documents(
    docs: DataFrame,
    lexicon: DataFrame,
    *,
    halvings: Sequence[int] = SUBSET_HALVINGS,
    seed: int = 0,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Return each document's `doc_id`, lexicon term count `n_terms` and `fingerprint`.

    A fingerprint is a sequence of signatures, each a hash of sorted distinct terms. The first
    covers the full lexicon and is equal for documents that differ only in word order, case,
    punctuation or out-of-lexicon terms. Each entry of `halvings` adds a signature over a random
    subset: the lexicon halved that many times. That signature is unaffected by edits outside the
    subset, and is empty if the document has no term in it. A lexicon larger than `broadcast_bytes`
    uses a salted shuffle join.

    A text with no lexicon terms uses its own hash as the first signature, so it only matches
    identical texts. Null text is treated as empty. Rows with the same id and text are deduplicated,
    even if the id is null. Long texts are not truncated. Empty input returns no rows, and other
    columns are ignored.
    """
    if not 1 <= len(halvings) <= 63 or min(halvings) < 1:
        raise ValueError("There must be 1 to 63 subsets, each halved at least once.")
    keyed = docs.select(
        "doc_id", F.xxhash64(text_or_empty()).alias("text_hash"), "text"
    )
    exploded_terms = F.posexplode_outer(
        split_terms(normalise_text(text_or_empty()))
    ).alias("at", "term")
    joined = _join_lexicon(
        keyed.select("doc_id", "text_hash", exploded_terms), lexicon, broadcast_bytes
    )
    in_lexicon = F.col("documents").isNotNull()
    # Always keep a document's first row so that every document appears in the aggregation.
    filtered = joined.filter(in_lexicon | (F.coalesce("at", F.lit(0)) == 0))
    sorted_terms = F.sort_array(F.collect_set(F.when(in_lexicon, F.col("term")))).alias(
        "terms"
    )
    doc_terms = filtered.groupBy("doc_id", "text_hash").agg(sorted_terms)

    def build_subset_mask(term: Column) -> Column:
        """Return a bitmask with bit n set if the term is retained in every halving of subset n."""
        step_masks = []
        for step in range(max(halvings)):
            finished_mask = sum(
                1 << i
                for i, num_halvings in enumerate(halvings)
                if num_halvings <= step
            )
            step_masks.append(
                F.xxhash64(F.lit(seed * 64 + step), term).bitwiseOR(finished_mask)
            )
        return reduce(lambda acc, mask: acc.bitwiseAND(mask), step_masks)

    def get_subset_terms(subset_id: Column) -> Column:
        return F.filter(
            "terms", lambda _, i: F.getbit(F.col("memberships")[i], subset_id) == 1
        )

    text_signature = F.lower(F.lpad(F.hex("text_hash"), SIGNATURE_DIGITS, "0"))
    full_signature = F.when(F.size("terms") > 0, _signature(F.col("terms"))).otherwise(
        text_signature
    )
    subset_signatures = F.transform(
        F.transform(F.lit(list(range(len(halvings)))), get_subset_terms), _signature
    )
    with_masks = doc_terms.withColumn(
        "memberships", evaluate_once(F.transform("terms", build_subset_mask))
    )
    return with_masks.select(
        "doc_id",
        F.size("terms").alias("n_terms"),
        F.concat_ws(SEPARATOR, full_signature, subset_signatures).alias("fingerprint"),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures, ignoring those empty in both fingerprints."""
    matches = F.zip_with(
        F.split(left, SEPARATOR),
        F.split(right, SEPARATOR),
        lambda x, y: F.when((x != "") | (y != ""), x == y),
    )
    compared = F.array_compact(matches)
    return F.try_divide(
        F.array_size(F.array_remove(compared, False)), F.array_size(compared)
    )


def _signature(sorted_terms: Column) -> Column:
    digest = F.left(F.sha1(F.array_join(sorted_terms, " ")), F.lit(SIGNATURE_DIGITS))
    return F.when(F.size(sorted_terms) > 0, digest).otherwise("")


def _join_lexicon(
    terms: DataFrame, lexicon: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Add each term's document frequency as `documents`, or null if it is not in the lexicon."""
    entries = lexicon.select("term", "documents")
    estimated_bytes = entries.agg(
        F.sum(F.octet_length("term") + BYTES_PER_BROADCAST_ROW)
    ).first()[0]
    if (estimated_bytes or 0) <= broadcast_bytes:
        return terms.join(F.broadcast(entries), "term", "left")
    term_counts = terms.groupBy("term").agg(F.count("*").alias("size"))
    term_stats = materialize_result(term_counts.join(entries, "term", "left"))
    return salted_join(terms, term_stats, ["term"], spread_by="doc_id", how="left")
