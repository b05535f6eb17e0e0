"""Standardize names that differ only in case, surrounding whitespace or Unicode normal form."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    pandas_udf,
    struct,
)

from quayside.functions.expressions import explode_records, quoted, record
from quayside.functions.parsing import strip
from quayside.operators.joins import salted_lookup_join, union_all
from quayside.operators.screening import build_bloom_filter, with_may_match
from quayside.operators.skew import HotKeys
from quayside.sources.tables import LOGISTICS, PORTS, ROUTES, ROW_NO, TRADE, TableSpec
from quayside.storage import materialize

TABLES = (LOGISTICS, PORTS, TRADE, ROUTES)
NAME_COLUMNS_BY_KIND = {
    "country": ("country", "reporter", "partner"),
    "code": ("iso3", "reporter_iso", "partner_iso", "country_iso"),
    "port": ("port_name", "start_port"),
    "city": ("destination_city",),
}


def get_name_columns(table: TableSpec) -> dict[str, str]:
    """Map each of a table's name columns to its entity kind."""
    return {
        name: kind
        for kind, names in NAME_COLUMNS_BY_KIND.items()
        for name in names
        if name in table.columns
    }


def build_spelling_lookup(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """List each column's spellings with their count (``n_cells``) and canonical form (``usual``).

    ``raw_dfs`` maps the name of each table in ``TABLES`` to its DataFrame. The canonical spelling
    is a name's most frequent variant within its ``kind`` across all tables, and ``usual_cells`` is
    its count. Ties are broken by shortest length, then lexicographically.
    """

    def unpivot_names(table: TableSpec) -> DataFrame:
        name_records = explode_records(
            record(
                table_name=table.name, column_name=name, kind=kind, spelling=col(name)
            )
            for name, kind in get_name_columns(table).items()
        )
        return raw_dfs[table.name].select(name_records).where(isnotnull("spelling"))

    # Spark has no built-in Unicode normalization. Only distinct spellings are sent to the UDF.
    normalize_udf = pandas_udf(
        lambda texts: texts.str.lower().str.normalize("NFC"), "string"
    )
    counts_df = (
        union_all(map(unpivot_names, TABLES))
        .groupBy("table_name", "column_name", "kind", "spelling")
        .agg(count("*").alias("n_cells"))
        .withColumn("name", normalize_udf(strip(col("spelling"))))
    )
    # Each window partition has one row per spelling and column, however frequent the name is.
    name_window = Window.partitionBy("kind", "name")
    spelling_window = name_window.orderBy("spelling").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    sort_key = struct(-col("all_cells"), length("spelling"), "spelling")
    canonical_columns = {
        "usual": F.min(sort_key).over(name_window)["spelling"],
        "usual_cells": F.max("all_cells").over(name_window),
    }
    totals_df = counts_df.withColumn(
        "all_cells", F.sum("n_cells").over(spelling_window)
    )
    return totals_df.withColumns(canonical_columns).drop("name", "all_cells")


def standardize_names(
    raw_df: DataFrame, table: TableSpec, lookup_df: DataFrame
) -> DataFrame:
    """Replace every name in a raw table with its canonical spelling.

    A Bloom filter limits the joins to rows that may contain a non-canonical spelling. Those rows
    are materialized first, so that a single pass finds the hot keys for all the joins.
    """
    variants_df = lookup_df.where(col("table_name") == table.name).where(
        "spelling != usual"
    )
    bloom_filter = build_bloom_filter(variants_df, ["column_name", "spelling"])
    flagged_df = raw_df.select(
        ROW_NO, struct(*map(quoted, raw_df.columns)).alias("row")
    )
    for name in get_name_columns(table):
        flagged_df = with_may_match(
            flagged_df, name, [lit(name), col("row")[name]], bloom_filter
        )
    may_change = expr(" OR ".join(get_name_columns(table)) or "false")
    candidates_df = materialize(flagged_df.where(may_change).select(ROW_NO, "row"))
    name_values = array(*(col("row")[name] for name in get_name_columns(table)))
    hot_keys = HotKeys.of(
        candidates_df.select(explode(name_values).alias("spelling")), ["spelling"]
    )
    for name in get_name_columns(table):
        column_variants_df = variants_df.where(col("column_name") == name).select(
            "spelling", "usual"
        )
        keyed_df = candidates_df.withColumn("spelling", col("row")[name])
        joined_df = salted_lookup_join(
            keyed_df, column_variants_df, ["spelling"], ROW_NO, hot=hot_keys
        )
        standardized_row = col("row").withField(name, coalesce("usual", "spelling"))
        candidates_df = joined_df.select(ROW_NO, standardized_row.alias("row"))
    return candidates_df.select("row.*").unionByName(
        flagged_df.where(~may_change).select("row.*")
    )
