"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_count, translate

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count the words in a text, delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def select_with_doc_id(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``doc_id`` and the given columns, dropping rows with a null id."""
    doc_id = col("doc_id").cast("long")
    return docs.filter(doc_id.isNotNull()).select(doc_id.alias("doc_id"), *columns)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and treating null text as empty."""
    return select_with_doc_id(docs, text_or_empty().alias("text"))


def filter_by_doc_ids(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``doc_id`` in ``selected_df``."""
    ids_df = selected_df.select(col("doc_id").alias("chosen_id"))
    matched_df = docs.join(ids_df, docs["doc_id"] == ids_df["chosen_id"], "left_semi")
    return matched_df.dropDuplicates(["doc_id"])
