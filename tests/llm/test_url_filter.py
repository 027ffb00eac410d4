"""Test URL parsing, rule precedence and the fitted classifier. All URLs are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratinglab.llm import jobs
from ratinglab.llm.columns import url_host, url_path
from ratinglab.llm.url_filter import (
    fit_url_model,
    evaluate_on_holdout,
    classify_urls,
    ngram_buckets,
)
from tests.llm.corpora import collect_sorted_by_id, generate_text

LABELLED_URL_SCHEMA = "url STRING, blocked BOOLEAN"
URL_CASES = [
    (
        "https://A.Example.COM/en/X?q=/#f",
        "a.example.com",
        "/en/X",
        "example.com/en/",
        "block",
    ),
    (
        "http://x.www.example.com/en/",
        "x.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://myexample.com/en/1", "myexample.com", "/en/1", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("ftp://net/es/a://b", "net", "/es/a://b", "net/es/", "block"),
    ("http://É.net/fr/\n#/x", "É.net", "/fr/\n", "net/fr/", "block"),
    ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
    ("http://a.org/" + "p" * 50_000, "a.org", "/" + "p" * 50_000, None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def create_labelled_urls_df(spark, seeds):
    templates = [
        "{}-casino.test/a",
        "{}.test/pills/1",
        "{}-garden.test/a",
        "{}.test/notes/1",
    ]
    rows = [
        (f"http://{templates[seed % 4].format(generate_text(seed, 1))}", seed % 4 < 2)
        for seed in seeds
    ]
    return spark.createDataFrame(rows, LABELLED_URL_SCHEMA)


def test_longest_matching_rule_takes_precedence(spark):
    untrained_model = fit_url_model(
        spark.createDataFrame([("http://a.test", None)], LABELLED_URL_SCHEMA)
    )
    rows = [(page_id, case[0]) for page_id, case in enumerate(URL_CASES)]
    pages_df = spark.createDataFrame(rows, "page_id BIGINT, url STRING")
    classified_rows = collect_sorted_by_id(
        classify_urls(pages_df, untrained_model, jobs.SITE_RULES), "page_id"
    )
    assert [tuple(row)[1:] for row in classified_rows] == [
        (*case, 0.5) for case in URL_CASES
    ]


def test_model_classifies_holdout_urls(spark):
    model = fit_url_model(create_labelled_urls_df(spark, range(200)))
    classified_df = classify_urls(
        create_labelled_urls_df(spark, range(200, 400)), model
    )
    assert classified_df.where("blocked != (verdict = 'block')").count() == 0


def test_holdout_metrics_distinguish_learnable_from_random_labels(spark):
    labelled_df = create_labelled_urls_df(spark, range(800))
    metrics = evaluate_on_holdout(labelled_df).first()
    assert (
        120 < metrics.n < 280
        and min(metrics.accuracy, metrics.precision, metrics.recall) > 0.98
    )
    random_labels_df = labelled_df.withColumn(
        "blocked", F.hash(url_host(F.col("url"))) > 0
    )
    assert evaluate_on_holdout(random_labels_df).first().accuracy < 0.7


def test_fit_converges_to_newton_method_optimum(spark):
    labelled_df = create_labelled_urls_df(spark, [*range(60), 0, 0])
    n_buckets = 64
    l2_penalty = 0.01
    model = fit_url_model(labelled_df, n_buckets, l2_penalty, n_steps=20)
    buckets = ngram_buckets(url_host(F.col("url")), url_path(F.col("url")), n_buckets)
    rows = (
        classify_urls(labelled_df, model)
        .select(buckets, "blocked", "block_score")
        .collect()
    )
    x = np.array(
        [np.bincount(row[0], minlength=n_buckets) / len(row[0]) ** 0.5 for row in rows]
    )
    y = np.array([row.blocked for row in rows])
    weights = np.zeros(n_buckets)
    for _ in range(20):
        p = 1 / (1 + np.exp(-model.intercept - x @ weights))
        hessian = (x.T * p * (1 - p)) @ x / len(y) + l2_penalty * np.eye(n_buckets)
        weights -= np.linalg.solve(
            hessian, x.T @ (p - y) / len(y) + l2_penalty * weights
        )
    assert [row.block_score for row in rows] == pytest.approx(p, abs=1e-4)


def test_job_classifies_every_page(spark, small_dir):
    verdicts_df = jobs.classify_page_urls(
        spark, small_dir, create_labelled_urls_df(spark, range(40))
    )
    assert (
        verdicts_df.count() == spark.read.parquet(f"{small_dir}/pages.parquet").count()
    )
    assert {row.verdict for row in verdicts_df.collect()} == {"allow", "block"}
