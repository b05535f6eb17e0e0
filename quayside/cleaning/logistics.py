"""Cleaning rules for the Logistics Performance Index (LPI)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col

from quayside.cleaning.audit import COLUMNS, VALIDATION, AuditTrail, RowCounter
from quayside.functions.labels import cut
from quayside.functions.numbers import clamp, to_indicator, weighted_score
from quayside.operators.rows import dedup_first
from quayside.sources.tables import LOGISTICS, ROW_NO

SCORE_COLUMNS = tuple(
    name for name, data_type in LOGISTICS.columns.items() if data_type == "double"
)

# Valid score range, bins for the overall score, and weights for the resilience score.
SCORE_RANGE = (1.0, 5.0)
CATEGORY_EDGES = (0, 2.5, 3.0, 3.5, 4.0, 5.1)
CATEGORY_LABELS = ("Très faible", "Faible", "Moyen", "Bon", "Excellent")
RESILIENCE_WEIGHTS = {
    "infrastructure": 0.30,
    "logistics_quality": 0.25,
    "timeliness": 0.25,
    "customs": 0.20,
}


def is_out_of_range(score_column: str) -> Column:
    """Check whether a score is outside ``SCORE_RANGE``."""
    return ~col(score_column).between(*SCORE_RANGE)


def clamp_scores(raw: DataFrame) -> DataFrame:
    """Clamp all score columns to ``SCORE_RANGE``."""
    return raw.withColumns(
        {name: clamp(col(name), *SCORE_RANGE) for name in SCORE_COLUMNS}
    )


def lpi_category() -> Column:
    """Bin the overall score into categories, with inclusive upper bounds."""
    return cut(col("lpi_score"), CATEGORY_EDGES, CATEGORY_LABELS)


def resilience_score(weights: Mapping[str, float] = RESILIENCE_WEIGHTS) -> Column:
    """Compute a weighted score of a country's resilience to logistics disruptions."""
    return weighted_score((col(name), weight) for name, weight in weights.items())


def above_world_avg(clamped_df: DataFrame) -> Column:
    """Return an indicator that is 1 for scores at or above the table mean.

    The mean uses decimal arithmetic, so a score equal to it is flagged regardless of partitioning.
    """
    score = col("lpi_score")
    return to_indicator(
        score
        >= clamped_df.agg(avg(score.cast("decimal(18,16)")).cast("double")).scalar()
    )


def clean(raw: DataFrame) -> DataFrame:
    """Clamp scores, add ratings and keep each country's first row. The mean includes duplicates."""
    clamped_df = clamp_scores(raw)
    rated_df = clamped_df.withColumns(
        {
            "lpi_category": lpi_category(),
            "resilience_score": resilience_score(),
            "above_world_avg": above_world_avg(clamped_df),
        }
    )
    return dedup_first(rated_df, LOGISTICS.key, ROW_NO)


def audit(count: RowCounter) -> AuditTrail:
    """Count the clamped values in each score column."""
    counts = count(**{f"off_{name}": is_out_of_range(name) for name in SCORE_COLUMNS})
    trail = AuditTrail("LPI", counts, counts.n_rows)
    trail.note(COLUMNS, "columns matched by normalized name")
    for name in SCORE_COLUMNS:
        trail.note(
            VALIDATION, f"{name} clamped to the scale of 1 to 5", counts[f"off_{name}"]
        )
    return trail
