"""Job that standardizes the spelling of countries, codes, ports and cities across all tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from quayside.cleaning import CLEANING_RULES, names
from quayside.runtime import map_concurrently, run_concurrently
from quayside.sources.tables import TableSpec, load, create_small_df
from quayside.storage import (
    COMPACT_CODEC,
    materialize,
    new_unique_path,
    temporary_stages,
    write_table,
)

REPORT_SCHEMA = (
    "table_name string, column_name string, changed_cells bigint, values_before bigint, "
    "values_after bigint, clean_rows_before bigint, clean_rows_after bigint"
)


def harmonize_names_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardize names to their most frequent spelling, then clean to deduplicate the variants.

    Standardized tables are written to ``rewritten``, which other jobs can use as their data
    directory, and cleaned tables to ``clean``. Returns change counts for each name column.
    """
    out_dir = out_dir or new_unique_path(spark, "harmonized")
    raw_dfs = {
        table.name: load(spark, data_dir, table, keep_extra=True)
        for table in names.TABLES
    }
    write_compressed = partial(write_table, compression=COMPACT_CODEC)

    def standardize_and_clean(table: TableSpec) -> tuple[int, int]:
        rules = CLEANING_RULES[table.name]
        rewritten_dir = f"{out_dir}/rewritten"
        standardized_df = names.standardize_names(
            raw_dfs[table.name], table, variants_df
        )
        write_compressed(standardized_df, f"{rewritten_dir}/{table.name}.parquet")
        reloaded_df = load(spark, rewritten_dir, table)
        path = f"{out_dir}/clean/{table.clean_name}.parquet"
        # Statistics do not depend on names, so the raw and standardized tables can share them.
        clean = partial(rules.clean, **rules.statistics(reloaded_df))
        return run_concurrently(
            spark,
            lambda: clean(load(spark, data_dir, table)).count(),
            lambda: write_compressed(clean(reloaded_df, **rules.storing), path).count(),
        )

    with temporary_stages(spark):
        spellings_df = materialize(names.build_spelling_lookup(raw_dfs))
        is_changed = col("spelling") != col("usual")
        column_stats_df = spellings_df.groupBy("table_name", "column_name").agg(
            F.sum(when(is_changed, col("n_cells")).otherwise(0)),
            count("*"),
            count_distinct("usual"),
        )
        stats_by_column = {tuple(row[:2]): row[2:] for row in column_stats_df.collect()}
        variants_df = materialize(
            spellings_df.filter(is_changed), "table_name", "column_name"
        )
        clean_counts = map_concurrently(spark, standardize_and_clean, names.TABLES)
    report_rows = [
        (
            table.name,
            column,
            *stats_by_column.get((table.name, column), (0, 0, 0)),
            *counts,
        )
        for table, counts in zip(names.TABLES, clean_counts)
        for column in names.get_name_columns(table)
    ]
    return create_small_df(spark, report_rows, REPORT_SCHEMA)
