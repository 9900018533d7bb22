"""Column expressions for document keys, word splitting and text normalisation."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Whitespace means these six ASCII characters throughout the package.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LETTERS_AND_DIGITS = r"\p{L}\p{M}\p{N}"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the whitespace-delimited words in `text`."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def without_white_space(text: Column) -> Column:
    """Remove all whitespace from `text`."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text)


def normalise_text(text: Column) -> Column:
    """Lowercase `text` and replace non-alphanumeric characters with spaces."""
    # Ruling out the most frequent characters first makes the pattern several times faster.
    separator_pattern = f"[^{ascii_lowercase} ](?<![{LETTERS_AND_DIGITS}]) ?"
    return F.regexp_replace(F.lower(text), separator_pattern, " ")


def split_terms(normalised_text: Column) -> Column:
    """Split the output of `normalise_text` into words, preserving their order."""
    return F.array_remove(F.split(normalised_text, " "), "")


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a generator so that Spark cannot inline and re-evaluate it in a lambda."""
    return F.explode(F.array(expr))


def document_key(*extra_cols: str) -> Column:
    """Build a key that identifies documents even with null or duplicate ids. It sorts by `doc_id`.

    Rows with the same id, text and `extra_cols` values have the same key.
    """
    return F.struct(
        F.col("doc_id"), F.xxhash64("text", *extra_cols).alias("content_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def select_documents(
    docs: DataFrame, selection: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the documents whose keys appear in `selection.document`, once per matching row.

    The other columns of `selection` are added, replacing any with the same name. `extra_cols` must
    match the columns passed to `document_key` when the keys were built.
    """
    key = unique_column_name(docs, "_document")
    row_num = unique_column_name(docs, "_copy")
    added_cols = [name for name in selection.columns if name != "document"]
    # Stored keys are nullable. Cast up front, as an implicit cast in the join reshuffles the texts.
    key_expr = document_key(*extra_cols).cast(selection.schema["document"].dataType)
    keyed = docs.withColumn(key, key_expr).drop(*added_cols)
    numbered = keyed.withColumn(
        row_num, F.row_number().over(Window.partitionBy(key).orderBy(key))
    )
    deduplicated = numbered.filter(F.col(row_num) == 1)
    return deduplicated.join(selection.withColumnRenamed("document", key), key).drop(
        key, row_num
    )
