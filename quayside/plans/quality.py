"""Data quality reports on the raw tables, before any cleaning."""

from __future__ import annotations

from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    months_between,
    trunc,
    when,
    zeroifnull,
)

from quayside.cleaning import canal, logistics, ports, routes, trade
from quayside.functions.expressions import explode_records, record
from quayside.functions.labels import year_month
from quayside.functions.numbers import percent
from quayside.functions.parsing import parse_date, parse_number
from quayside.operators.joins import union_all
from quayside.operators.quality import (
    count_duplicates,
    count_violations,
    quality_profile,
)
from quayside.operators.series import Series
from quayside.runtime import map_concurrently
from quayside.sources.tables import (
    CANAL,
    LOGISTICS,
    PORTS,
    RAW_TABLES,
    ROUTES,
    ROW_NO,
    TRADE,
    WATERWAY,
    TableSpec,
    load,
)
from quayside.storage import materialize

CATEGORICAL_COLUMNS = (
    (PORTS, ("anchorage", "drydock", "railway", "harbor_size")),
    (TRADE, ("year", "flow")),
    (CANAL, ("event_flag",)),
    (ROUTES, ("risk_level",)),
)


def _with_table_name(table: TableSpec, df: DataFrame) -> DataFrame:
    return df.select(lit(table.name).alias("table_name"), "*")


def build_validation_rules() -> dict[str, dict[str, Column]]:
    """Return the violation condition of each rule, keyed by table name and rule name."""
    return {
        LOGISTICS.name: {
            f"{s}_range": logistics.is_out_of_range(s) for s in logistics.SCORE_COLUMNS
        },
        PORTS.name: {
            "coordinates": ports.has_invalid_coordinates(),
            "depth_missing": parse_number(col("max_depth")).isNull(),
        },
        TRADE.name: {
            "value_not_positive": col(trade.VALUE_COLUMN) <= 0,
            "year_outside": ~trade.is_in_period(),
            "self_trade": trade.is_self_trade(),
        },
        CANAL.name: {
            "date_invalid": parse_date(col("date")).isNull(),
            "total_mismatch": canal.total_mismatch(),
        },
        ROUTES.name: {
            "distance_not_positive": col(routes.DISTANCE_COLUMN) <= 0,
            "speed_implausible": (col(routes.DISTANCE_COLUMN) > 0)
            & routes.is_implausible_duration(),
        },
    }


def quality_profile_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns, null cells and exact duplicate rows of each raw table."""

    def profile_table(table: TableSpec) -> DataFrame:
        return quality_profile(load(spark, data_dir, table).drop(ROW_NO), table.name)

    return union_all(map_concurrently(spark, profile_table, RAW_TABLES))


def quality_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that violate each validation rule, evaluating rules independently."""
    rules = build_validation_rules()

    def count_table_violations(table: TableSpec) -> DataFrame:
        return _with_table_name(
            table, count_violations(load(spark, data_dir, table), rules[table.name])
        )

    return union_all(map_concurrently(spark, count_table_violations, RAW_TABLES))


def duplicate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate business keys in each raw table, and how many have conflicting values."""

    def count_table_duplicates(table: TableSpec) -> DataFrame:
        return _with_table_name(
            table,
            count_duplicates(load(spark, data_dir, table).drop(ROW_NO), table.key),
        )

    return union_all(
        map_concurrently(
            spark, count_table_duplicates, [t for t in RAW_TABLES if t.key]
        )
    )


def ports_bad_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ports with invalid coordinates. Cleaning keeps them, so they must be fixed upstream."""
    problem = (
        when(ports.is_invalid_latitude() & ports.is_invalid_longitude(), "both")
        .when(ports.is_invalid_latitude(), "latitude")
        .otherwise("longitude")
    )
    invalid_ports = load(spark, data_dir, PORTS, where=ports.has_invalid_coordinates())
    return invalid_ports.select(
        ROW_NO,
        "port_name",
        "country",
        "latitude",
        "longitude",
        problem.alias("problem"),
    )


def category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each categorical column's sorted values and frequencies, to reveal unexpected codes.

    A corrupted column can have as many distinct values as rows, so positions use ``Series``.
    """

    def count_values(table: TableSpec, col_names: tuple[str, ...]) -> DataFrame:
        cells = explode_records(
            record(
                column_name=name,
                value=col(name).cast("string"),
                number=col(name) if table.columns[name] == "bigint" else 0,
            )
            for name in col_names
        )
        values = load(spark, data_dir, table).select(cells)
        return _with_table_name(
            table, values.groupBy(*values.columns).agg(count("*").alias("n"))
        )

    counts = materialize(union_all(starmap(count_values, CATEGORICAL_COLUMNS)))
    is_not_null = isnotnull("value")
    return (
        Series.of(counts, "column_name", "number", "value")
        .with_stats(n_rows=F.sum("n"))
        .with_sum_before("earlier", is_not_null.cast("int"))
        .rows()
        .filter(is_not_null)
        .select(
            "table_name",
            "column_name",
            "value",
            (col("earlier") + 1).cast("int").alias("position"),
            "n",
            percent(col("n"), col("n_rows")).alias("share_pct"),
        )
    )


def canal_calendar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each waterway reports once a month and in date order, as trend metrics assume."""
    report_date = col("date")
    month = col("month")
    n_rows = col("n_rows")
    reports = load(spark, data_dir, CANAL).select(
        WATERWAY, ROW_NO, parse_date(report_date).alias("date")
    )
    monthly_counts = (
        canal.partition_by_waterway(reports)
        .with_max_before("latest_so_far", report_date)
        .rows()
        .groupBy(WATERWAY, trunc(report_date, "month").alias("month"))
        .agg(
            count("*").alias("n_rows"),
            count_if(report_date < col("latest_so_far")).alias("late"),
        )
    )
    expected_months = months_between(F.max(month), F.min(month)).cast("bigint") + 1
    summary = monthly_counts.groupBy(WATERWAY).agg(
        F.sum(n_rows).alias("n_rows"),
        F.sum(when(month.isNull(), n_rows).otherwise(0)).alias("bad_dates"),
        year_month(F.min(month)).alias("first_month"),
        year_month(F.max(month)).alias("last_month"),
        zeroifnull(expected_months - count(month)).alias("missing_months"),
        F.sum(when(month.isNull(), 0).otherwise(n_rows - 1)).alias("repeated_rows"),
        F.sum("late").alias("late_rows"),
    )
    n_violations = expr("bad_dates + missing_months + repeated_rows + late_rows")
    return summary.withColumn("is_regular", n_violations == 0)
