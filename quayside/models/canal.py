"""A seasonal baseline for canal traffic, fitted for all waterways at once by aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    format_string,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    month,
    sequence,
    try_element_at,
    zeroifnull,
)

from quayside.cleaning import load_clean
from quayside.cleaning.canal import TOTAL_COLUMN
from quayside.models.training import evaluate_holdout
from quayside.operators.joins import salted_lookup_join
from quayside.sources.csv_files import write_csv
from quayside.sources.tables import CANAL, ROW_NO, WATERWAY
from quayside.storage import materialize, new_unique_path, write_table

MIN_MONTHS = 24


def forecast_year(
    history_df: DataFrame, year: int, min_months: int = MIN_MONTHS
) -> DataFrame:
    """Return twelve monthly forecasts for each waterway with enough distinct months of history.

    The model is a least-squares fit with one intercept per calendar month and a shared yearly
    trend. A calendar month with no history falls back to the level of the whole series. Reports
    are pre-aggregated by month, so a waterway with many reports does not cause skew.
    """
    monthly_df = history_df.groupBy(
        WATERWAY, month("date").alias("month"), (F.year("date") - year).alias("t")
    ).agg(count("*").alias("n"), F.sum(col(TOTAL_COLUMN).cast("double")).alias("y"))
    seasonal_df = monthly_df.groupBy(WATERWAY, "month").agg(
        count("*").alias("n_months"),
        F.sum("n").alias("n"),
        F.sum("y").alias("y"),
        expr("sum(double(n) * t)").alias("t"),
        expr("sum(double(n) * t * t)").alias("tt"),
        expr("sum(t * y)").alias("ty"),
    )
    fitted_df = (
        seasonal_df.groupBy(WATERWAY)
        .agg(
            F.sum("n_months").alias("n_months"),
            expr("struct(sum(y) / sum(n) AS y, sum(t) / sum(n) AS t)").alias("overall"),
            expr("collect_list(struct(month, struct(y / n AS y, t / n AS t)))").alias(
                "seasons"
            ),
            expr("try_divide(sum(ty - t * y / n), sum(tt - t * t / n))").alias("trend"),
        )
        .filter(col("n_months") >= min_months)
    )
    means = coalesce(try_element_at(map_from_entries("seasons"), "month"), "overall")
    forecast = means["y"] - zeroifnull("trend") * means["t"]
    return fitted_df.withColumn("month", explode(sequence(lit(1), lit(12)))).select(
        WATERWAY,
        format_string(f"{year:04d}-%02d", "month").alias("year_month"),
        col("overall.y").alias("flat_mean"),
        greatest(forecast, lit(0.0)).alias("forecast"),
    )


def canal_baseline_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, year: int = 2024
) -> DataFrame:
    """Forecast each waterway's non-crisis traffic for ``year`` from earlier non-crisis months.

    Modelling seasonality and trend gives a fairer baseline for crisis losses than a flat mean.
    The non-crisis months of ``year`` are the test set.
    """
    output_path = f"{out_dir or new_unique_path(spark, 'models')}/canal_baseline"
    reports_df = load_clean(spark, data_dir, CANAL)
    non_crisis_df = reports_df.filter((col("is_crisis") == 0) & isnotnull(TOTAL_COLUMN))
    non_crisis_df = materialize(
        non_crisis_df.select(ROW_NO, WATERWAY, "date", "year_month", TOTAL_COLUMN)
    )
    forecasts_df = write_table(
        forecast_year(non_crisis_df.filter(F.year("date") < year), year),
        f"{output_path}/predictions",
    )
    actuals_df = non_crisis_df.filter(F.year("date") == year)
    test_df = salted_lookup_join(
        actuals_df, forecasts_df, [WATERWAY, "year_month"], ROW_NO, "inner"
    )
    errors = (
        F.abs(col(name) - col(TOTAL_COLUMN)) for name in ("forecast", "flat_mean")
    )
    write_csv(
        evaluate_holdout(test_df, "mean_absolute_error", *errors),
        f"{output_path}/held_out",
    )
    return forecasts_df
