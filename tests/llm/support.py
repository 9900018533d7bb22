"""Helpers for building small test corpora. All words, languages and sources are synthetic."""

from __future__ import annotations

import re
from collections.abc import Hashable, Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "north": "kar vik stor ulf gren tha bjor nes holm dra sky ung".split(),
    "south": "la mi no ce ri ta llo pe ña su do que".split(),
    "east": "жи ва ро ско да ле ну пре том ки ста бы".split(),
}
# Column names that the operators use themselves, for testing name collisions.
COLLIDING_COLUMN_NAMES = (
    *(
        "document",
        "_document",
        "_copy",
        "_kept",
        "_lines",
        "_salt",
        "row",
        "size",
        "digest",
    ),
    *("node", "words", "term", "summary", "position", "count", "lot", "label", "kept"),
    *("n_lines", "n_removed", "shard", "slot", "epoch", "score", "rejected"),
)


def words(rng: Random, count: int, lang: str = "north") -> list[str]:
    """Generate random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def random_text(seed: int, word_count: int = 60, lang: str = "north") -> str:
    """Generate a line of random words, deterministic for the given arguments."""
    return " ".join(words(Random(seed), word_count, lang))


def apply_random_edits(text: str, rng: Random, num_edits: int) -> str:
    """Apply random word substitutions, insertions and deletions to the text."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        tokens[index : index + num_removed] = words(rng, num_added)
    return " ".join(tokens)


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return null, empty, letterless, non-ASCII and very long texts, a duplicate and a null ID."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "12 345 !?",
        "😀 \0  Ünï 漢字",
        random_text(777, 20_000),
    ]
    duplicate_row = (first_id + len(texts), random_text(first_id), None, None)
    rows = [(first_id + offset, text, None, None) for offset, text in enumerate(texts)]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (None, random_text(first_id + 1), None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) rows; omitted trailing fields are null.

    Also adds `n_chars` and a sentinel column for each of `COLLIDING_COLUMN_NAMES`.
    """
    records = [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))
    colliding_columns = {name: F.lit("mine") for name in COLLIDING_COLUMN_NAMES}
    return df.withColumns(
        {"n_chars": F.length("text").cast("long"), **colliding_columns}
    )


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
