"""A document quality classifier that combines text features with site-level priors.

A logistic model gives each text a log likelihood ratio. Hierarchical empirical Bayes supplies the
prior: the rate of good documents under a path is shrunk towards its host's rate, and the host's
towards the corpus rate. Each level's shrinkage strength is estimated from its between-group
variance, so a sparse site or an uninformative level has little effect on the prior.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    lower,
    pmod,
    regexp_extract,
    try_divide,
    try_parse_url,
    when,
    xxhash64,
)

from quayside.llm.arrays import Batches, slices
from quayside.llm.documents import select_with_doc_id, filter_by_doc_ids, text_or_empty
from quayside.llm.quality_features import FEATURES, measure
from quayside.operators.joins import salted_lookup_join
from quayside.storage import materialize

# Bounds on a level's prior strength, as a pseudo-count of documents.
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e9
_MAX_LOG_ODDS = 30.0
_RIDGE_PENALTY = 1.0
_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class TextModel:
    """A logistic model on ``FEATURES``, with the base log odds of a positive training label."""

    weights: tuple[float, ...]
    intercept: float
    base_log_odds: float

    def log_odds(self, features: Column) -> Column:
        """Return the clipped log odds that a document is good, based on text features alone."""
        terms = (features[index] * weight for index, weight in enumerate(self.weights))
        logit = sum(terms, lit(self.intercept))
        return greatest(least(logit, lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS))


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's lowercase host and top-level directory, or nulls if it cannot be parsed."""
    host = lower(try_parse_url(url, lit("HOST")))
    return host, regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_training_rows: int = 100_000,
) -> DataFrame:
    """Score each document's probability of being good and flag those that meet ``threshold``.

    ``labels`` has a ``quality`` of 0 or 1 for some ``doc_id`` values. The text model is fitted on
    at most ``max_training_rows`` of them, sampled by hash; site statistics use all documents.
    ``host`` and ``path`` define the site hierarchy and can come from ``extract_host_and_path``.

    The result has ``doc_id``, ``text_probability``, the leave-one-out ``host_prior`` and
    ``path_prior``, the posterior ``quality``, and ``kept``.

    A null host or path forms its own group. A text that is null or has no words gets quality 0
    and is excluded from site statistics. Null labels are ignored and conflicting labels are
    averaged; with no labels, the text probability is 0.5. Duplicate rows are each scored, rows
    without an id are dropped, and empty input gives an empty result.
    """
    input_df = select_with_doc_id(
        docs,
        host.cast("string").alias("host"),
        path.cast("string").alias("path"),
        text_or_empty().alias("text"),
    )
    schema = "doc_id long, host string, path string, features array<float>, has_words boolean"
    features_df = materialize(input_df.mapInArrow(_extract_feature_batches, schema))
    model = fit_text_model(features_df.filter("has_words"), labels, max_training_rows)

    scored_df = features_df.withColumn(
        "log_odds", model.log_odds(col("features"))
    ).select(
        "doc_id",
        "host",
        "path",
        (col("log_odds") - model.base_log_odds).alias("evidence"),
        col("has_words").cast("int").alias("n"),
        when(col("has_words"), _sigmoid(col("log_odds"))).otherwise(0.0).alias("good"),
    )
    prior = col("path_prior")
    posterior = _sigmoid(col("evidence") + log(prior) - log1p(-prior))
    # Log odds are undefined when the prior rounds to 0 or 1, so fall back to the prior itself.
    quality = col("n") * coalesce(posterior, prior)
    return _add_site_priors(scored_df).select(
        "doc_id",
        col("good").alias("text_probability"),
        "host_prior",
        "path_prior",
        quality.alias("quality"),
        (quality >= threshold).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column
) -> DataFrame:
    """Return one row, with all its columns, for each document that passes ``score_quality``."""
    return filter_by_doc_ids(
        docs, score_quality(docs, labels, host, path).filter("kept")
    )


def fit_text_model(
    features_df: DataFrame, labels: DataFrame, max_rows: int
) -> TextModel:
    """Fit a ridge logistic regression by Newton's method on at most ``max_rows`` labelled rows."""
    valid_labels = select_with_doc_id(labels, "quality").filter(
        col("quality").isin(0, 1)
    )
    fraction = min(1.0, max_rows / max(valid_labels.count(), 1))
    sampled_labels = valid_labels.filter(
        pmod(xxhash64("doc_id"), lit(2**40)) < fraction * 2**40
    )
    targets_df = sampled_labels.groupBy("doc_id").agg(avg("quality").alias("target"))
    sample = (
        features_df.join(targets_df, "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    sample = sample.select("features", "target").toArrow()
    if not len(sample):
        return TextModel((0.0,) * len(FEATURES), 0.0, 0.0)

    target = sample["target"].to_numpy()
    features = sample["features"].combine_chunks().flatten().to_numpy().astype(float)
    features = features.reshape(len(target), len(FEATURES))
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.05)
    design = np.column_stack([(features - mean) / std, np.ones(len(target))])
    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        fitted = (1 + np.tanh(design @ coefficients / 2)) / 2
        hessian = (
            design.T * (fitted * (1 - fitted))
        ) @ design + _RIDGE_PENALTY * np.eye(design.shape[1])
        step = np.linalg.solve(
            hessian, design.T @ (target - fitted) - _RIDGE_PENALTY * coefficients
        )
        coefficients += step
        if np.abs(step).max() < 1e-8:
            break
    weights = coefficients[:-1] / std
    base_log_odds = math.log((target.sum() + 1) / ((1 - target).sum() + 1))
    intercept = float(coefficients[-1] - weights @ mean)
    return TextModel(tuple(weights.tolist()), intercept, base_log_odds)


def _extract_feature_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        features = measure(batch["text"]).astype(np.float32)
        offsets = np.arange(0, features.size + 1, len(FEATURES), dtype=np.int32)
        feature_batch = batch.drop_columns("text")
        feature_batch = feature_batch.append_column(
            "features", pa.ListArray.from_arrays(offsets, features.ravel())
        )
        has_words = features[:, FEATURES.index("log_words")] > 0
        yield feature_batch.append_column("has_words", pa.array(has_words))


def _add_site_priors(scored_df: DataFrame) -> DataFrame:
    """Add the leave-one-out posterior means of each row's host and path.

    Each row counts as ``n`` documents, of which ``good`` are expected to be good.
    """
    path_stats = materialize(
        scored_df.groupBy("host", "path").agg(
            F.sum("n").cast("double").alias("path_n"), F.sum("good").alias("path_good")
        )
    )
    host_stats = path_stats.groupBy("host").agg(
        F.sum("path_n").alias("host_n"), F.sum("path_good").alias("host_good")
    )
    n_docs, n_good = (
        total or 0.0
        for total in path_stats.agg(F.sum("path_n"), F.sum("path_good")).first()
    )
    base_rate = (n_good + 1) / (n_docs + 2)
    site_stats = salted_lookup_join(
        path_stats, host_stats, ["host"], "path", nulls_equal=True
    )
    corpus_columns = {"corpus_n": lit(n_docs), "corpus_good": lit(n_good)}
    host_strength = _estimate_prior_strength(
        host_stats.withColumns(corpus_columns), "host", "corpus", base_rate
    )
    path_strength = _estimate_prior_strength(site_stats, "path", "host", base_rate)

    def shrink_to_parent(level: str, parent_mean: Column, strength: float) -> Column:
        others_good = col(f"{level}_good") - col("good")
        others_n = col(f"{level}_n") - col("n")
        return (others_good + strength * parent_mean) / (others_n + strength)

    return (
        salted_lookup_join(
            scored_df, site_stats, ["host", "path"], "doc_id", nulls_equal=True
        )
        .withColumn(
            "host_prior", shrink_to_parent("host", lit(base_rate), host_strength)
        )
        .withColumn(
            "path_prior", shrink_to_parent("path", col("host_prior"), path_strength)
        )
    )


def _estimate_prior_strength(
    group_stats: DataFrame, level: str, parent: str, base_rate: float
) -> float:
    """Estimate a level's beta prior pseudo-count by the beta-binomial method of moments."""
    n = col(f"{level}_n")
    parent_n = col(f"{parent}_n")
    residual = col(f"{level}_good") / n - try_divide(f"{parent}_good", parent_n)
    correction = 1 - n / parent_n
    sum_of_squares, degrees_of_freedom, correlation_scale = (
        group_stats.filter(n > 0)
        .agg(
            F.sum(n * residual * residual),
            F.sum(correction),
            F.sum((n - 1) * correction),
        )
        .first()
    )
    if not correlation_scale:
        return _MAX_STRENGTH
    correlation = (
        sum_of_squares / (base_rate * (1 - base_rate)) - degrees_of_freedom
    ) / correlation_scale
    return max(1 / max(correlation, 1 / _MAX_STRENGTH) - 1, _MIN_STRENGTH)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
