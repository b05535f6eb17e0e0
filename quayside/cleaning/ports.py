"""Cleaning rules and risk scores for the port index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from quayside.cleaning.audit import (
    COORDINATES,
    ENCODING,
    IMPUTATION,
    AuditTrail,
    RowCounter,
)
from quayside.functions.labels import cut
from quayside.functions.numbers import scale_by_max, weighted_score
from quayside.functions.parsing import encode_yes_no, parse_number
from quayside.operators.median import exact_median
from quayside.operators.rows import dedup_first, sparse_dedup_first
from quayside.sources.tables import PORTS, ROW_NO

# Weights for the risk and infrastructure scores, and bins for the risk score.
SHALLOWNESS_WEIGHT = 0.40
CONGESTION_WEIGHT = 0.60
DEPTH_WEIGHT = 0.5
FACILITY_WEIGHTS = {"anchorage": 0.2, "drydock": 0.15, "railway": 0.15}
RISK_EDGES = (0, 0.3, 0.5, 0.7, 1.01)
RISK_LABELS = ("Faible", "Modéré", "Élevé", "Critique")

LOW_RISK = RISK_LABELS[0]
CRITICAL_RISK = RISK_LABELS[-1]
CRITICAL_RISK_ABOVE = RISK_EDGES[-2]
ACCEPTABLE_RISK_SCORE = 0.5


def parse_max_depth(raw: DataFrame) -> DataFrame:
    """Parse ``max_depth`` as a number of metres. Non-numeric values become null."""
    return raw.withColumn("max_depth", parse_number(col("max_depth")))


def is_invalid_latitude() -> Column:
    """Check whether the latitude is outside [-90, 90]."""
    return ~col("latitude").between(-90, 90)


def is_invalid_longitude() -> Column:
    """Check whether the longitude is outside [-180, 180]."""
    return ~col("longitude").between(-180, 180)


def has_invalid_coordinates() -> Column:
    """Check whether either coordinate is out of range; null if one is null and the other valid."""
    return is_invalid_latitude() | is_invalid_longitude()


def risk_score(
    global_max_depth: Column,
    weights: tuple[float, float] = (SHALLOWNESS_WEIGHT, CONGESTION_WEIGHT),
) -> Column:
    """Compute a weighted score of shallowness (relative to the deepest port) and congestion."""
    shallowness = scale_by_max(col("max_depth"), global_max_depth, invert=True)
    return weighted_score(zip((shallowness, col("congestion_index")), weights))


def risk_category() -> Column:
    """Bin the rounded risk score into categories; null if the score is 0 or out of range."""
    return cut(col("risk_score"), RISK_EDGES, RISK_LABELS)


def infrastructure_score(global_max_depth: Column) -> Column:
    """Compute a weighted score of depth and facilities, which must already be encoded as 0 or 1."""
    facility_terms = [(col(name), weight) for name, weight in FACILITY_WEIGHTS.items()]
    return weighted_score(
        [
            (scale_by_max(col("max_depth"), global_max_depth), DEPTH_WEIGHT),
            *facility_terms,
        ]
    )


def statistics(raw: DataFrame) -> dict[str, float | None]:
    """Compute the median depth used to impute missing depths."""
    return {"median_depth": exact_median(parse_max_depth(raw), "max_depth")}


def clean(
    raw: DataFrame, median_depth: float | None = None, sparse: bool = False
) -> DataFrame:
    """Impute missing depths, keep the first row per port, encode facilities and add scores.

    The median and maximum depths are computed before deduplication.
    """
    parsed_df = parse_max_depth(raw)
    global_max_depth = parsed_df.agg(F.max("max_depth")).scalar()
    if median_depth is None:
        median_depth = exact_median(parsed_df, "max_depth")
    imputed_df = parsed_df.withColumn(
        "max_depth", coalesce("max_depth", lit(median_depth))
    )
    dedup = sparse_dedup_first if sparse else dedup_first
    return (
        dedup(imputed_df, PORTS.key, ROW_NO)
        .withColumns({name: encode_yes_no(col(name)) for name in FACILITY_WEIGHTS})
        .withColumn("risk_score", risk_score(global_max_depth))
        .withColumn("risk_category", risk_category())
        .withColumn("infrastructure_score", infrastructure_score(global_max_depth))
    )


def audit(count: RowCounter, median_depth: float | None) -> AuditTrail:
    """Count invalid coordinates and imputed depths, and report the median depth."""
    counts = count(
        misplaced=has_invalid_coordinates(),
        filled=parse_number(col("max_depth")).isNull(),
    )
    trail = AuditTrail("WPI", counts, counts.n_rows)
    trail.note(COORDINATES, "impossible coordinates counted and kept", counts.misplaced)
    detail = f"missing depths take the median in metres: {median_depth}"
    trail.check(IMPUTATION, detail, counts.filled)
    for name in FACILITY_WEIGHTS:
        trail.note(ENCODING, f"{name} is 1 for Yes and 0 otherwise")
    return trail
