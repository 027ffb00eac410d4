"""Classifies URLs with explicit rules, falling back to logistic regression on character n-grams.

Features, gradients and scores are all DataFrame expressions. Inference is one narrow projection;
only the derivatives, two values per hash bucket, are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.columns import (
    passthrough_struct,
    sanitize_text,
    uniform_hash,
    url_host,
    url_path,
)
from ratinglab.runtime import literal_array
from ratinglab.sources.storage import checkpoint_with_metrics

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
EXAMPLES_PER_TASK = 100_000
INITIAL_STEP_SIZE = 0.01
RESULT_COLUMNS = ("host", "path", "rule", "verdict", "block_score")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, on paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression with an intercept and one weight per character n-gram hash bucket."""

    weights: tuple[float, ...]
    intercept: float

    def probability(self, buckets: Column) -> Column:
        """Return the probability that a URL should be blocked, given its n-gram hash `buckets`."""
        weights = literal_array(self.weights, "FLOAT")
        weight_sum = F.aggregate(
            buckets, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
        )
        return 1 / (1 + F.exp(-self.intercept - weight_sum * _feature_value(buckets)))


def fit_url_model(
    labelled: DataFrame,
    n_buckets: int = 1 << 15,
    penalty: float = 2e-5,
    n_steps: int = 10,
) -> UrlModel:
    """Minimise the L2-regularised log loss over all rows of `url` and the Boolean label `blocked`.

    The intercept is fixed at the smoothed base rate, which becomes the score for a URL with only
    unseen features. Each iteration runs one aggregation. The gradient is preconditioned by each
    bucket's curvature so that rare n-grams converge as fast as common ones, and the step size is
    derived from the previous iteration (Barzilai and Borwein, 1988).

    Unlabelled rows are dropped, and rows are not deduplicated. If there are no labelled rows,
    the model scores every URL 0.5.
    """
    if penalty <= 0:
        raise ValueError("The penalty must be positive")
    url = sanitize_text("url")
    examples, metrics = checkpoint_with_metrics(
        labelled.where(F.col("blocked").isNotNull()).select(
            ngram_buckets(url_host(url), url_path(url), n_buckets).alias("buckets"),
            F.col("blocked").cast("double").alias("label"),
        ),
        n=F.count("*"),
        n_blocked=F.count_if(F.col("label") == 1),
    )
    examples = examples.coalesce(max(math.ceil(metrics["n"] / EXAMPLES_PER_TASK), 1))
    intercept = math.log(
        (metrics["n_blocked"] + 1) / (metrics["n"] - metrics["n_blocked"] + 1)
    )
    weights, update, prev_gradient = np.zeros((3, n_buckets))
    for _ in range(n_steps if metrics["n"] else 0):
        model = UrlModel(tuple(weights.round(6).tolist()), intercept)
        loss_gradient, curvature = _loss_derivatives(examples, model) / metrics["n"]
        gradient = loss_gradient + penalty * weights
        curvature = curvature + penalty
        grad_diff = gradient - prev_gradient
        step_size = (
            update @ grad_diff / (grad_diff**2 / curvature).sum()
            if update @ grad_diff > 0
            else INITIAL_STEP_SIZE
        )
        update = -step_size * gradient / curvature
        prev_gradient = gradient
        weights += update
    return UrlModel(tuple(weights.round(6).tolist()), intercept)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, the matching `rule`, `verdict` and `block_score` for each `url`.

    The longest matching rule takes precedence, with ties going to the first. If none matches,
    `rule` is null and the URL is blocked if its score exceeds `threshold`. A URL that is null or
    lacks `://` is scored with an empty host and path. Each row is classified independently. Other
    columns are preserved unless they collide with a result column. Empty input produces empty output.
    """
    url = sanitize_text("url")
    parsed = pages.select(
        passthrough_struct(pages, *RESULT_COLUMNS),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    host, path = F.col("host"), F.col("path")
    sorted_rules = literal_array(
        map(asdict, sorted(rules, key=lambda rule: -len(rule.host + rule.path))),
        "STRUCT<verdict: STRING, host: STRING, path: STRING>",
    )

    def matches_rule(rule: Column) -> Column:
        host_matches = F.concat(F.lit("."), host).endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return host_matches & path.startswith(rule["path"])

    scored = parsed.withColumns(
        {
            "fit": F.get(F.filter(sorted_rules, matches_rule), 0),
            "block_score": model.probability(
                ngram_buckets(host, path, len(model.weights))
            ),
        }
    )
    model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumns(
        {
            "rule": F.concat("fit.host", "fit.path"),
            "verdict": F.coalesce("fit.verdict", model_verdict),
        }
    ).select("row.*", *RESULT_COLUMNS)


def evaluate_on_holdout(
    labelled: DataFrame, holdout_fraction: float = 0.25
) -> DataFrame:
    """Hold out `holdout_fraction` of the hosts, train on the rest, and evaluate on the holdout.

    Returns one row with the holdout URL count `n`, `accuracy`, and the `precision` and `recall` of
    the blocked class. A metric is null if its denominator is zero.
    """
    examples = labelled.where(F.col("blocked").isNotNull()).select("url", "blocked")
    is_held_out = uniform_hash(url_host(sanitize_text("url"))) < holdout_fraction
    predictions = classify_urls(
        examples.where(is_held_out), fit_url_model(examples.where(~is_held_out))
    )
    predicted = F.col("verdict") == BLOCK
    actual = F.col("blocked")
    return predictions.agg(
        F.count("*").alias("n"),
        F.avg((predicted == actual).cast("int")).alias("accuracy"),
        F.try_divide(F.count_if(predicted & actual), F.count_if(predicted)).alias(
            "precision"
        ),
        F.try_divide(F.count_if(predicted & actual), F.count_if(actual)).alias(
            "recall"
        ),
    )


def ngram_buckets(host: Column, path: Column, n_buckets: int) -> Column:
    """Return the hash bucket of each character n-gram, with separate host and path namespaces."""

    def hash_ngrams(name: str, part: Column, n: int) -> Column:
        padded = F.concat(F.lit("^"), F.lower(part), F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))."), 1)
        return F.transform(
            ngrams, lambda ngram: F.pmod(F.hash(F.lit(name), ngram), n_buckets)
        )

    parts = {"host": host, "path": path}
    return F.concat(
        *(hash_ngrams(name, parts[name], n) for name in parts for n in NGRAM_LENGTHS)
    )


def _feature_value(buckets: Column) -> Column:
    """Return the per-n-gram feature value, scaled so long and short URLs have the same norm."""
    return 1 / F.sqrt(F.greatest(F.size(buckets), F.lit(1)))


def _loss_derivatives(examples: DataFrame, model: UrlModel) -> np.ndarray:
    """Compute each bucket's gradient and curvature upper bound, summed over the examples."""
    buckets, value = F.col("buckets"), F.col("value")
    error = model.probability(buckets) - F.col("label")
    sums = (
        examples.withColumns({"error": error, "value": _feature_value(buckets)})
        .select(F.explode(buckets).alias("bucket"), "error", "value")
        .groupBy("bucket")
        .agg(F.sum(F.col("error") * value), F.sum(value * value / 4))
    )
    derivatives = np.zeros((2, len(model.weights)))
    for bucket, *totals in sums.collect():
        derivatives[:, bucket] = totals
    return derivatives
