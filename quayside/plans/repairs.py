"""Remediation reports for data owners: values that cleaning overwrote and issues it cannot fix."""

from __future__ import annotations

from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct

from quayside.cleaning import canal, logistics, names, ports, routes, trade
from quayside.functions.expressions import explode_records, record
from quayside.operators.aggregates import value_counts
from quayside.operators.joins import anti_join, union_all
from quayside.operators.median import impute_median
from quayside.operators.rows import filter_positive_amounts
from quayside.sources.tables import (
    CANAL,
    LOGISTICS,
    MARKERS,
    PORTS,
    ROUTES,
    ROW_NO,
    TRADE,
    WATERWAY,
    TableSpec,
    load,
)

# Each entry is (parent table, key column, foreign keys that reference it).
KEY_RELATIONSHIPS = (
    (
        LOGISTICS,
        "iso3",
        [
            (PORTS, "iso3"),
            (TRADE, "reporter_iso"),
            (TRADE, "partner_iso"),
            (ROUTES, "country_iso"),
        ],
    ),
    (PORTS, "port_name", [(ROUTES, "start_port")]),
    (CANAL, WATERWAY, [(MARKERS, WATERWAY)]),
)


def _with_reported_values(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumn("reported", struct(*columns))


def _get_changed_cells(
    repaired_df: DataFrame, table: TableSpec, rule: str
) -> DataFrame:
    cells = explode_records(
        record(
            table_name=table.name,
            row_no=col(ROW_NO),
            rule=rule,
            column_name=name,
            reported=col("reported")[name].cast("double"),
            repaired=col(name).cast("double"),
        )
        for name in repaired_df.schema["reported"].dataType.names
    )
    return repaired_df.select(cells).filter(
        ~col("reported").eqNullSafe(col("repaired"))
    )


def repaired_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reported and repaired value of every numeric cell that a cleaning rule overwrites.

    The audit log only records counts. Rows later dropped by deduplication are included.
    """
    scores = _with_reported_values(
        load(spark, data_dir, LOGISTICS), *logistics.SCORE_COLUMNS
    )
    depths = _with_reported_values(
        ports.parse_max_depth(load(spark, data_dir, PORTS)), "max_depth"
    )
    totals = canal.partition_by_waterway(
        _with_reported_values(
            canal.load_dated_reports(spark, data_dir), canal.TOTAL_COLUMN
        )
    )
    legs = _with_reported_values(
        filter_positive_amounts(load(spark, data_dir, ROUTES), routes.DISTANCE_COLUMN),
        routes.DURATION_COLUMN,
    )
    return union_all(
        [
            _get_changed_cells(logistics.clamp_scores(scores), LOGISTICS, "clamped"),
            _get_changed_cells(impute_median(depths, "max_depth"), PORTS, "median"),
            _get_changed_cells(
                canal.reconcile_totals(totals).rows(), CANAL, "reconciled"
            ),
            _get_changed_cells(routes.repair_durations(legs), ROUTES, "typical_speed"),
        ]
    )


def trade_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trade flows whose first and latest valid reports have different values.

    Cleaning keeps the first report. If the later one was a correction, the clean table is off by
    ``difference_usd``.
    """
    first_value = col("kept_usd")
    latest_value = col("latest_usd")
    return (
        trade.load_valid_reports(spark, data_dir)
        .groupBy(*TRADE.key)
        .agg(
            count("*").alias("n_reports"),
            min_by(trade.VALUE_COLUMN, ROW_NO).alias("kept_usd"),
            max_by(trade.VALUE_COLUMN, ROW_NO).alias("latest_usd"),
        )
        .filter(~first_value.eqNullSafe(latest_value))
        .withColumn("difference_usd", latest_value - first_value)
    )


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned foreign keys (country codes, ports and waterways) with their row counts.

    These keys silently fail to match in joins, which explains gaps in reports that combine tables.
    """

    def find_orphans(
        parent: TableSpec, key: str, foreign_keys: list[tuple[TableSpec, str]]
    ) -> DataFrame:
        child_keys = union_all(
            value_counts(load(spark, data_dir, table), col_name).select(
                lit(table.name).alias("table_name"),
                lit(col_name).alias("column_name"),
                col(col_name).alias("value"),
                lit(parent.name).alias("missing_from"),
                col("n").alias("n_rows"),
            )
            for table, col_name in foreign_keys
        )
        parent_keys = load(spark, data_dir, parent).select(col(key).alias("value"))
        orphans = anti_join(child_keys, parent_keys, ["value"])
        return orphans.withColumn("value", col("value").cast("string"))

    return union_all(starmap(find_orphans, KEY_RELATIONSHIPS))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List name variants that differ only in case, surrounding whitespace or Unicode form.

    Keys are compared exactly, so a variant ``spelling`` escapes deduplication and splits totals.
    ``usual`` is the most frequent spelling of that country, port or city across all tables.
    """
    spellings = names.build_spelling_lookup(
        {t.name: load(spark, data_dir, t) for t in names.TABLES}
    )
    return (
        spellings.filter((col("kind") != "code") & (col("spelling") != col("usual")))
        .groupBy("kind", "spelling")
        .agg(
            F.sum("n_cells").alias("n_rows"),
            F.max("usual").alias("usual"),
            F.max("usual_cells").alias("usual_rows"),
        )
    )
