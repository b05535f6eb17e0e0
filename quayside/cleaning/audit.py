"""Audit log with one row per action in a cleaning run."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import count, count_if

from quayside.operators.quality import count_in_profile, quality_profile
from quayside.sources.tables import ROW_NO, TableSpec, create_small_df

LOG_SCHEMA = (
    "dataset string, step int, action string, detail string, affected bigint, "
    "lignes_avant bigint, lignes_apres bigint, timestamp string"
)

# Action names are in French because the log's consumers expect them that way.
COLUMNS = "Colonnes"
VALIDATION = "Validation"
COORDINATES = "Coordonnées"
IMPUTATION = "Imputation"
ENCODING = "Encodage"
FILTERING = "Filtrage"
DATES = "Dates"
CORRECTION = "Correction"
OUTLIERS = "Outliers"
ENRICHMENT = "Enrichissement"
DUPLICATES = "Doublons"
EXPORT = "Export"

# Computes audit metrics: ``count_rows`` or ``count_and_profile`` bound to the raw DataFrame.
RowCounter = Callable[..., Row]


def count_rows(df: DataFrame, *extremes: Column, **conditions: Column) -> Row:
    """Compute ``n_rows``, a count per named condition and min/max aggregates in a single scan."""
    counts = (count_if(condition).alias(name) for name, condition in conditions.items())
    return df.agg(count("*").alias("n_rows"), *counts, *extremes).first()


def count_and_profile(
    df: DataFrame, table: TableSpec, *extremes: Column, **conditions: Column
) -> Row:
    """Compute the table's quality profile followed by the ``count_rows`` metrics in one query."""
    counts = (
        count_in_profile(condition).alias(name)
        for name, condition in conditions.items()
    )
    return quality_profile(df.drop(ROW_NO), table.name, *counts, *extremes).first()


@dataclass
class AuditTrail:
    """Ordered log of the actions applied to one dataset, with its raw metrics in ``found``."""

    dataset: str
    found: Row = field(default_factory=Row)
    valid_rows: int = 0
    entries: list[tuple] = field(default_factory=list)

    def note(
        self,
        action: str,
        detail: str,
        affected: int | None = None,
        rows_left: int | None = None,
    ) -> None:
        """Log an action. If it removed rows, also record the raw row count and ``rows_left``."""
        has_removed_rows = affected and rows_left is not None
        row_counts = (
            (self.found.n_rows, rows_left) if has_removed_rows else (None, None)
        )
        now = datetime.now().isoformat(sep=" ", timespec="seconds")
        step = len(self.entries) + 1
        self.entries.append(
            (self.dataset, step, action, detail, affected, *row_counts, now)
        )

    def check(
        self, action: str, detail: str, affected: int, rows_left: int | None = None
    ) -> None:
        """Log a check as ``action`` if it affected any rows, otherwise as a passed validation."""
        self.note(action if affected else VALIDATION, detail, affected, rows_left)

    def finish(
        self, table: TableSpec, added_columns: Sequence[str], clean_row_count: int
    ) -> AuditTrail:
        """Log the final steps common to all datasets: enrichment, deduplication and export."""
        self.note(ENRICHMENT, f"added {', '.join(added_columns)}")
        if table.key:
            detail = f"later repeats of ({', '.join(table.key)}) removed"
            self.note(
                DUPLICATES, detail, self.valid_rows - clean_row_count, clean_row_count
            )
        self.note(EXPORT, f"rows of {table.clean_name}", clean_row_count)
        return self


def build_audit_log(spark: SparkSession, trails: Iterable[AuditTrail]) -> DataFrame:
    """Combine the entries of several audit trails into one DataFrame."""
    return create_small_df(
        spark, (entry for trail in trails for entry in trail.entries), LOG_SCHEMA
    )
