"""Schema inference and casting for undeclared CSV columns.

Parsed records store these columns in ``extras``, a map from normalized header name to field value.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, try_element_at

from quayside.functions.parsing import inferred_type, infer_field_type, parse_as

EXTRAS_COL = "extras"
MAX_EXTRA_COLUMNS = 2_000


def infer_extra_column_types(
    names_df: DataFrame, records_df: DataFrame
) -> dict[str, str]:
    """Infer the type of each column in ``names_df`` from all records whose file has that column."""
    fields_df = records_df.select(explode(EXTRAS_COL).alias("name", "field"))
    field_types_df = fields_df.withColumn("kind", infer_field_type(col("field")))
    column_types_df = field_types_df.groupBy("name").agg(
        inferred_type(col("kind")).alias("type")
    )
    schema_df = (
        names_df.distinct().join(column_types_df, "name", "left").fillna("string")
    )
    columns = schema_df.take(MAX_EXTRA_COLUMNS + 1)
    if len(columns) > MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"The files have more than {MAX_EXTRA_COLUMNS} undeclared columns."
        )
    return dict(sorted(columns))


def cast_extra_columns(column_types: Mapping[str, str]) -> list[Column]:
    """Extract ``extras`` entries as typed columns, which are null for files that lack them."""
    return [
        parse_as(try_element_at(EXTRAS_COL, lit(name)), data_type).alias(name)
        for name, data_type in column_types.items()
    ]
