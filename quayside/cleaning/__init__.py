"""Cleaning rules for the five datasets.

Each dataset module defines ``clean(raw)``, which returns the cleaned rows, and ``audit(count)``,
which counts the raw rows affected by each step. ``quayside.jobs`` persists both results.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from quayside.cleaning import canal, logistics, ports, routes, trade
from quayside.cleaning.audit import AuditTrail
from quayside.functions.expressions import quoted
from quayside.sources import tables
from quayside.storage import read_table


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning and audit configuration for one raw table.

    ``statistics`` computes table-level statistics, passed as keyword arguments to ``clean`` and
    ``audit``. ``review`` appends audit entries that require the cleaned rows. ``storing`` holds
    performance options for ``clean`` that do not change its output and help when all columns are
    needed.
    """

    clean: Callable[..., DataFrame]
    audit: Callable[..., AuditTrail]
    statistics: Callable[[DataFrame], dict[str, Any]] = lambda raw: {}
    review: Callable[[AuditTrail, DataFrame], None] = lambda trail, cleaned: None
    storing: dict[str, Any] = field(default_factory=dict)


_SPARSE_OPTIONS = {"sparse": True}
CLEANING_RULES = {
    tables.LOGISTICS.name: CleaningRules(logistics.clean, logistics.audit),
    tables.PORTS.name: CleaningRules(
        ports.clean, ports.audit, ports.statistics, storing=_SPARSE_OPTIONS
    ),
    tables.TRADE.name: CleaningRules(trade.clean, trade.audit, trade.statistics),
    tables.CANAL.name: CleaningRules(canal.clean, canal.audit, review=canal.review),
    tables.ROUTES.name: CleaningRules(
        routes.clean, routes.audit, routes.statistics, storing=_SPARSE_OPTIONS
    ),
}


def clean_table(raw: DataFrame, table: tables.TableSpec, **options: Any) -> DataFrame:
    """Apply a table's cleaning rules.

    Columns outside the declared schema are passed through at the end and do not affect cleaning.
    If one has the same name as a derived column, the derived column replaces it.
    """
    extra_columns = [name for name in raw.columns if name not in table.columns]
    if not extra_columns:
        return CLEANING_RULES[table.name].clean(raw, **options)
    nested_df = raw.select(
        *table.columns, struct(*map(quoted, extra_columns)).alias("_extra")
    )
    cleaned_df = CLEANING_RULES[table.name].clean(nested_df, **options)
    clean_columns = cleaned_df.drop("_extra").columns
    return cleaned_df.select(
        *clean_columns,
        *(col("_extra")[n].alias(n) for n in extra_columns if n not in clean_columns),
    )


def load_clean(
    spark: SparkSession, data_dir: str, table: tables.TableSpec
) -> DataFrame:
    """Load the cleaned rows of a table.

    If ``data_dir`` is the cleaning job's output, read the persisted table. Otherwise clean the raw
    table on the fly; Spark prunes the steps whose columns the caller never uses.
    """
    path = tables.find_stored_clean_path(spark, data_dir, table)
    if not path:
        return clean_table(tables.load(spark, data_dir, table), table)
    stored_df = read_table(spark, path)
    return stored_df.withColumn(
        tables.ROW_NO, tables.validate_row_no(stored_df, table.clean_name)
    )
