"""Reports on delivered CSV files, used to decide which to load and which to reject."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    posexplode,
    transform,
    when,
    zeroifnull,
)

from quayside.functions.parsing import inferred_type, infer_field_type, null_if_missing
from quayside.sources.deliveries import (
    check_headers,
    select_first_parts,
    load_deliveries,
    padded_fields,
    split_records,
)


def _load_checked_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_headers(load_deliveries(spark, data_dir))


def csv_check_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's normalized header against its dataset's required columns."""
    return select_first_parts(_load_checked_files(spark, data_dir)).drop(
        "content", "records_before"
    )


def csv_profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, columns, null cells, duplicates and overlong records per file with a header."""
    is_data_row = (col("record_no") > 0) & ~col("overlong")
    record_counts = (
        split_records(_load_checked_files(spark, data_dir), "dataset", header_row=True)
        .withColumn(
            "cells", when(is_data_row, transform(padded_fields(), null_if_missing))
        )
        .groupBy("file_id", "dataset", "width", "overlong", "cells")
        .agg(count("*").alias("copies"))
    )

    def weighted_sum(value: Column) -> Column:
        return zeroifnull(F.sum(col("copies") * value.cast("int")))

    n_rows = weighted_sum(isnotnull("cells"))
    nulls_in_record = col("width") - array_size(array_compact("cells"))
    return (
        record_counts.groupBy("file_id", "dataset", "width")
        .agg(
            n_rows.alias("n_rows"),
            col("width").alias("n_columns"),
            weighted_sum(nulls_in_record).alias("null_cells"),
            (n_rows - count("cells")).alias("duplicate_rows"),
            weighted_sum(col("overlong")).alias("overlong_records"),
        )
        .drop("width")
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types, to detect numeric columns that would load as strings."""
    files = _load_checked_files(spark, data_dir)
    field_type = col("kind")
    column_stats = (
        split_records(files)
        .filter(~col("overlong"))
        .select("file_id", posexplode(padded_fields()).alias("index", "field"))
        .withColumn("kind", infer_field_type(col("field")))
        .groupBy("file_id", "index")
        .agg(
            count_if(field_type == "null").alias("null_cells"),
            count_if(field_type == "text").alias("text_cells"),
            inferred_type(field_type).alias("inferred_type"),
        )
    )
    return (
        select_first_parts(files)
        .select("file_id", posexplode("header").alias("index", "column_name"))
        .join(column_stats, ["file_id", "index"], "left")
        .select(
            "file_id",
            (col("index") + 1).alias("position"),
            "column_name",
            coalesce("inferred_type", lit("string")).alias("inferred_type"),
            zeroifnull("null_cells").alias("null_cells"),
            zeroifnull("text_cells").alias("text_cells"),
        )
    )
