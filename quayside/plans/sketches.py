"""Approximate aggregates with stated error bounds. Tasks shuffle fixed-size sketches, not rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from quayside.cleaning.trade import VALUE_COLUMN
from quayside.functions.expressions import explode_records, record
from quayside.functions.numbers import all_not_null
from quayside.operators.joins import union_all
from quayside.operators.sketching import frequent_items, aggregate_per_bundle, quantiles
from quayside.plans.overview import raw_measures
from quayside.sources.tables import (
    PORTS,
    ROUTES,
    TRADE,
    TableSpec,
    load,
    create_small_df,
)

QUANTILE_MEASURES = (
    "max_depth",
    "congestion_index",
    "trade_value_usd",
    "total_transits",
    "distance_km",
)
ENTITY_KEYS = (
    (
        TRADE,
        {
            "reporters": ["reporter"],
            "partners": ["partner"],
            "trade_pairs": ["reporter", "partner"],
        },
    ),
    (PORTS, {"ports": ["port_name", "country"]}),
    (
        ROUTES,
        {"cities": ["destination_city"], "legs": ["start_port", "destination_city"]},
    ),
)

# A theta sketch retains the smallest hashes, so it is insensitive to row order and duplicates.
# With 2**14 entries it is exact up to that cardinality, with a standard error under 1% beyond it.
_THETA_LG_NOM_ENTRIES = 14


def approx_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate quantiles of the main measures, with a rank error of at most 0.1%."""
    probabilities = [percent / 100 for percent in percents]
    quantiles_df = union_all(
        quantiles(values_df, col("value"), probabilities, 1250).withColumn(
            "measure", lit(measure)
        )
        for measure, values_df in raw_measures(
            spark, data_dir, QUANTILE_MEASURES
        ).items()
    )
    estimates_by_percent = map_from_arrays(lit(list(percents)), "estimates")
    estimates_df = quantiles_df.select(
        "*", explode(estimates_by_percent).alias("percent", "estimate")
    )
    return estimates_df.filter("n > 0").select("measure", "percent", "n", "estimate")


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct countries, ports, cities and pairs in the raw tables to validate a load."""

    def build_sketches(
        table: TableSpec, entity_keys: dict[str, list[str]]
    ) -> DataFrame:
        sketches = explode_records(
            record(
                entity=entity,
                n_rows=count_if(all_not_null(*columns)),
                sketch=theta_sketch_agg(
                    when(all_not_null(*columns), xxhash64(*columns)),
                    _THETA_LG_NOM_ENTRIES,
                ),
            )
            for entity, columns in entity_keys.items()
        )
        return aggregate_per_bundle(load(spark, data_dir, table), sketches)

    entity_names = [entity for _, entity_keys in ENTITY_KEYS for entity in entity_keys]
    zero_counts_df = create_small_df(
        spark, [(name, 0) for name in entity_names], "entity string, n_rows bigint"
    )
    partial_sketches_df = union_all(
        build_sketches(table, entity_keys) for table, entity_keys in ENTITY_KEYS
    )
    return (
        partial_sketches_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("entity")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            theta_sketch_estimate(
                theta_union_agg("sketch", _THETA_LG_NOM_ENTRIES)
            ).alias("estimate"),
        )
    )


def approx_reporter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct partner count and median flow value per reporter, at any group size."""
    partner_sketch = theta_sketch_agg(xxhash64("partner"), _THETA_LG_NOM_ENTRIES)
    return (
        load(
            spark,
            data_dir,
            TRADE,
            where=all_not_null("reporter", "partner") & (col(VALUE_COLUMN) > 0),
        )
        .groupBy("reporter")
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_estimate(partner_sketch).alias("partners_estimate"),
            percentile_approx(VALUE_COLUMN, 0.5, 250).alias("median_estimate"),
        )
    )


def approx_busiest_ports(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find the most frequent origin ports using a frequent-items sketch.

    Includes every port that starts at least ``share`` of the routes, and none below half that.
    The sketch is sized to keep the count error under a tenth of ``share``.
    """
    threshold = 0.75 * share
    routes_df = load(spark, data_dir, ROUTES).filter(isnotnull("start_port"))
    sketch_sizes = math.ceil(2 / share), math.ceil(40 / share)
    busiest_df = frequent_items(routes_df, col("start_port"), *sketch_sizes)
    busiest_df = busiest_df.toDF("start_port", "routes_estimate", "n_total")
    return busiest_df.filter(col("routes_estimate") >= threshold * col("n_total"))
