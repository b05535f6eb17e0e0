"""Cleaning rules and cost estimates for port-to-city road routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, try_divide, when

from quayside.cleaning.audit import CORRECTION, FILTERING, AuditTrail, RowCounter
from quayside.functions.labels import threshold_label
from quayside.functions.numbers import all_not_null, round_half_even
from quayside.operators.rows import (
    dedup_first,
    has_non_positive,
    filter_positive_amounts,
    is_invalid_amount,
    sparse_dedup_first,
)
from quayside.sources.tables import ROUTES, ROW_NO

DISTANCE_COLUMN = "distance_km"
DURATION_COLUMN = "duration_minutes"
RISK_LEVELS = ("Low", "Medium", "High")

# Truck speeds in km/h, cost and emissions per kilometre, and distance bins for corridors.
PLAUSIBLE_SPEED_RANGE_KMH = (10, 150)
TYPICAL_SPEED_KMH = 70
USD_PER_KM = 2.1
CO2_KG_PER_KM = 0.062
CORRIDOR_LIMITS_KM = (100, 500)
CORRIDOR_LABELS = ("Court (<100km)", "Moyen (100-500km)", "Long (>500km)")


def is_high_risk() -> Column:
    """Check whether the source ``risk_level`` is exactly ``High``."""
    return col("risk_level").eqNullSafe("High")


def speed_kmh(minutes: Column | None = None) -> Column:
    """Compute average speed over ``minutes`` (default: the route's duration); null if that is 0."""
    return round_half_even(
        try_divide(
            DISTANCE_COLUMN, (col(DURATION_COLUMN) if minutes is None else minutes) / 60
        ),
        1,
    )


def is_implausible_duration(
    speed_range: tuple[float, float] = PLAUSIBLE_SPEED_RANGE_KMH,
) -> Column:
    """Check whether the implied speed is out of range. False if distance or duration is null."""
    return coalesce(
        ~speed_kmh().between(*speed_range),
        all_not_null(DISTANCE_COLUMN, DURATION_COLUMN),
    )


def estimate_duration_minutes(speed: float = TYPICAL_SPEED_KMH) -> Column:
    """Estimate the driving time at a constant speed."""
    return col(DISTANCE_COLUMN) / speed * 60


def impute_duration_minutes(
    speed_range: tuple[float, float] = PLAUSIBLE_SPEED_RANGE_KMH,
    speed: float = TYPICAL_SPEED_KMH,
) -> Column:
    """Return the reported duration if plausible, otherwise a rounded constant-speed estimate."""
    imputed_duration = when(
        is_implausible_duration(speed_range),
        round_half_even(estimate_duration_minutes(speed)),
    )
    return imputed_duration.otherwise(col(DURATION_COLUMN))


def repair_durations(
    routes_df: DataFrame,
    speed_range: tuple[float, float] = PLAUSIBLE_SPEED_RANGE_KMH,
    speed: float = TYPICAL_SPEED_KMH,
) -> DataFrame:
    """Replace implausible durations with estimates and add ``speed_kmh``."""
    imputed_df = routes_df.withColumn(
        DURATION_COLUMN, impute_duration_minutes(speed_range, speed)
    )
    return imputed_df.withColumn("speed_kmh", speed_kmh())


def route_cost_columns(
    usd_per_km: float = USD_PER_KM, co2_kg_per_km: float = CO2_KG_PER_KM
) -> dict[str, Column]:
    """Return columns for a route's duration in hours, estimated cost and CO2 emissions."""
    return {
        "duration_hours": round_half_even(col(DURATION_COLUMN) / 60, 2),
        "cost_estimate_usd": round_half_even(col(DISTANCE_COLUMN) * usd_per_km),
        "co2_kg": round_half_even(col(DISTANCE_COLUMN) * co2_kg_per_km, 1),
    }


def corridor() -> Column:
    """Bin routes by distance. A null distance is classified as long."""
    return threshold_label(col(DISTANCE_COLUMN), CORRIDOR_LIMITS_KM, CORRIDOR_LABELS)


def statistics(raw: DataFrame) -> dict[str, bool]:
    """Determine whether to drop null distances, which applies if any distance is non-positive."""
    return {"drop_missing": has_non_positive(raw, DISTANCE_COLUMN)}


def clean(
    raw: DataFrame, drop_missing: bool | None = None, sparse: bool = False
) -> DataFrame:
    """Drop invalid distances, keep the first row per route, repair durations and add costs."""
    dedup = sparse_dedup_first if sparse else dedup_first
    routes_df = dedup(
        filter_positive_amounts(raw, DISTANCE_COLUMN, drop_missing), ROUTES.key, ROW_NO
    )
    return repair_durations(routes_df).withColumns(
        {**route_cost_columns(), "corridor": corridor()}
    )


def audit(count: RowCounter, drop_missing: bool) -> AuditTrail:
    """Count rejected distances and repaired durations, and report the observed speed range."""
    is_valid = ~is_invalid_amount(DISTANCE_COLUMN, drop_missing)
    speed = when(is_valid, speed_kmh())
    counts = count(
        F.min(speed).alias("slowest"),
        F.max(speed).alias("fastest"),
        not_positive=col(DISTANCE_COLUMN) <= 0,
        kept=is_valid,
        repaired=is_valid & is_implausible_duration(),
    )
    trail = AuditTrail("Routes", counts, counts.kept)
    trail.check(
        FILTERING, "distances must be positive", counts.not_positive, counts.kept
    )
    speed_summary = f"speeds found from {counts.slowest} to {counts.fastest} km/h"
    trail.check(
        CORRECTION,
        f"{speed_summary}; implausible ones assume {TYPICAL_SPEED_KMH}",
        counts.repaired,
    )
    return trail
