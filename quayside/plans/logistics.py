"""Reports on the Logistics Performance Index (LPI)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit

from quayside.cleaning.logistics import SCORE_COLUMNS
from quayside.cleaning.ports import parse_max_depth
from quayside.functions.expressions import explode_records, record
from quayside.functions.numbers import bounded_mean, first_where
from quayside.operators.aggregates import grouped_histogram
from quayside.operators.inference import (
    ALPHA,
    corr_matrix,
    fit_line,
    pearson_test,
    ttest_pooled,
)
from quayside.operators.joins import salted_lookup_join
from quayside.operators.median import median_split
from quayside.operators.ranking import top_k
from quayside.plans import FOCUS_COUNTRY, FOCUS_ISO3
from quayside.runtime import get_or_compute
from quayside.sources.tables import LOGISTICS, PORTS, ROW_NO, load
from quayside.storage import materialize

LPI_DIMENSIONS = (
    "customs",
    "infrastructure",
    "logistics_quality",
    "tracking_tracing",
    "timeliness",
)


def logistics_leaders(
    spark: SparkSession, data_dir: str, k: int = 15, focus: str = FOCUS_COUNTRY
) -> DataFrame:
    """Return the top ``k`` LPI scores with the world mean, flagging the focus country."""
    lpi = load(spark, data_dir, LOGISTICS)
    return top_k(lpi, "lpi_score", k, ROW_NO).select(
        "position",
        ROW_NO,
        "country",
        "lpi_score",
        lpi.agg(avg("lpi_score")).scalar().alias("world_mean"),
        col("country").eqNullSafe(focus).alias("is_focus"),
    )


def logistics_correlations(
    spark: SparkSession, data_dir: str, dimensions: Sequence[str] = LPI_DIMENSIONS
) -> DataFrame:
    """Compute the full correlation matrix of the LPI dimensions."""
    matrix = corr_matrix(load(spark, data_dir, LOGISTICS), dimensions)
    return matrix.withColumnsRenamed({"a": "dimension_a", "b": "dimension_b"})


def logistics_summary(
    spark: SparkSession, data_dir: str, focus: str = FOCUS_ISO3
) -> DataFrame:
    """Return the mean and range of LPI scores, and the focus country's score and published rank."""
    score = col("lpi_score")
    is_focus = col("iso3") == focus
    return load(spark, data_dir, LOGISTICS).agg(
        count("*").alias("n_rows"),
        avg(score).alias("mean_score"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
        first_where(score, is_focus, ROW_NO).alias("focus_score"),
        first_where(col("rank"), is_focus, ROW_NO).alias("focus_rank"),
    )


def country_vs_world(
    spark: SparkSession, data_dir: str, focus: str = FOCUS_ISO3
) -> DataFrame:
    """Compare the focus country with the world mean on each score to show where it lags."""
    is_focus = col("iso3") == focus
    comparisons = explode_records(
        record(
            score=score_col,
            focus_value=first_where(col(score_col), is_focus, ROW_NO),
            world_mean=avg(score_col),
        )
        for score_col in SCORE_COLUMNS
    )
    comparison_df = load(spark, data_dir, LOGISTICS).agg(comparisons)
    return comparison_df.withColumn("gap", col("focus_value") - col("world_mean"))


def _load_scores_with_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rows with a non-null LPI score, joined to their country's mean port ``depth``."""

    def join_scores_with_depth() -> DataFrame:
        depths = (
            parse_max_depth(load(spark, data_dir, PORTS))
            .groupBy("iso3")
            .agg(bounded_mean("max_depth").alias("depth"))
            .filter(isnotnull("depth"))
        )
        scores = load(spark, data_dir, LOGISTICS).filter(isnotnull("lpi_score"))
        joined = salted_lookup_join(scores, depths, ["iso3"], ROW_NO, "inner")
        return joined.select(ROW_NO, "iso3", "lpi_score", "depth")

    return get_or_compute(
        ("scores with depth", data_dir), join_scores_with_depth, keep=materialize
    )


def _split_by_median_score(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, float | None]:
    """Return the LPI table with an ``lpi_group`` column, and the median score used to split it."""
    lpi = load(spark, data_dir, LOGISTICS)
    return get_or_compute(
        ("score halves", data_dir), lambda: median_split(lpi, "lpi_score", "lpi_group")
    )


def logistics_depth_test(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA
) -> DataFrame:
    """Run a Pearson correlation test between a country's LPI score and its mean port depth."""
    result = pearson_test(
        _load_scores_with_depth(spark, data_dir), "lpi_score", "depth", alpha=alpha
    )
    return result.select("n", "r", "p_value", "significant", "slope", "intercept")


def logistics_depth_fit(
    spark: SparkSession, data_dir: str, line_points: int = 50
) -> DataFrame:
    """Return each country's LPI score and mean port depth, plus the fitted regression line."""
    points = _load_scores_with_depth(spark, data_dir).select(
        lit("point").alias("kind"),
        col(ROW_NO).alias("seq"),
        "iso3",
        "lpi_score",
        "depth",
    )
    line = fit_line(points, "lpi_score", "depth", line_points).withColumn(
        "kind", lit("line")
    )
    return points.unionByName(line, allowMissingColumns=True)


def timeliness_ttest(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA
) -> DataFrame:
    """Test whether timeliness differs between countries above and below the median score."""
    split_df, median = _split_by_median_score(spark, data_dir)
    return ttest_pooled(
        split_df, "timeliness", col("lpi_group") == "high", alpha=alpha
    ).select(
        lit(median).cast("double").alias("median_score"),
        col("n_a").alias("n_high"),
        col("n_b").alias("n_low"),
        col("mean_a").alias("mean_high"),
        col("mean_b").alias("mean_low"),
        "t_stat",
        "dof",
        "p_value",
        "significant",
    )


def timeliness_histograms(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compute timeliness histograms for the high and low LPI groups, each over its own range."""
    split_df, _ = _split_by_median_score(spark, data_dir)
    counts = grouped_histogram(
        split_df, "lpi_group", "timeliness", [bins], ("high", "low")
    )
    return counts.drop("bins")
