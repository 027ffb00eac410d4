"""Test PCA whitening against a singular value decomposition of the full centred data matrix."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratinglab.llm import jobs
from ratinglab.llm.whitening import Whitening, fit_whitening, whiten
from ratinglab.sources.outputs import Outputs
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, collect_sorted_by_id


def create_embeddings_df(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(vectors)), "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    )


def generate_anisotropic_vectors(spreads, n_rows=400):
    """Generate vectors with standard deviations `spreads` along random orthogonal directions."""
    rng = np.random.default_rng(0)
    directions, _ = np.linalg.qr(rng.normal(size=(len(spreads), len(spreads))))
    return rng.normal(size=(n_rows, len(spreads))) * spreads @ directions


def assert_equals_svd(model, rows, tolerance):
    centred = (rows - rows[0]) - (rows - rows[0]).mean(axis=0)
    _, singular_values, directions = np.linalg.svd(centred, full_matrices=False)
    n_components = len(model.components)
    assert model.variances == pytest.approx(
        singular_values[:n_components] ** 2 / len(rows), rel=tolerance, abs=0
    )
    assert model.explained == pytest.approx(
        singular_values[:n_components] ** 2 / (singular_values**2).sum(), tolerance
    )
    assert np.abs(
        np.vecdot(model.components, directions[:n_components])
    ) == pytest.approx(1, abs=tolerance)
    assert model.identity_error < tolerance


def test_recovers_low_variance_components_lost_by_covariance_method(spark):
    rows = generate_anisotropic_vectors(np.logspace(0, -10, 8))
    model = fit_whitening(create_embeddings_df(spark, rows.tolist()))
    assert len(model.components) == 8
    assert_equals_svd(model, rows, 1e-5)
    min_eigenvalue = np.linalg.eigvalsh(np.cov(rows.T, bias=True))[0]
    assert min_eigenvalue != pytest.approx(model.variances[-1], rel=0.5, abs=0)


def test_whitening_is_unaffected_by_large_offset_duplicates_and_invalid_vectors(spark):
    rows = np.floor(generate_anisotropic_vectors([90, 30, 10, 3])) + 1e12
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, None, 4.0],
        [np.nan] * 4,
        [np.inf, 0.0, 0.0, 0.0],
    ]
    embeddings_df = create_embeddings_df(
        spark, [*rows.tolist(), *[rows[0].tolist()] * 200, *invalid_vectors]
    )
    embeddings_df = embeddings_df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "vector", "whitened"], F.lit("mine"))
    )
    model = fit_whitening(embeddings_df, n_components=3)
    assert model.centre.n == 400 and (model.components.max(axis=1) > 0.5).all()
    assert_equals_svd(model, rows, 1e-12)
    result = collect_sorted_by_id(whiten(embeddings_df, model), "vec_id")
    assert [row.whitened for row in result[600:]] == [None] * 6 and result[
        0
    ].vector == "mine"
    whitened = np.array([row.whitened for row in result[:400]])
    assert whitened.T @ whitened / 400 == pytest.approx(np.eye(3), abs=1e-12)


@pytest.mark.parametrize("scale", [1e-200, 1e200])
def test_extreme_scales_do_not_overflow_or_underflow(spark, scale):
    model = fit_whitening(
        create_embeddings_df(
            spark, (generate_anisotropic_vectors([3, 1], 20) * scale).tolist()
        )
    )
    assert len(model.components) == 2 and model.identity_error < 1e-12


def test_drops_zero_variance_components(spark):
    a, b = np.unique(np.floor(generate_anisotropic_vectors([50, 20])), axis=0).T
    low_rank_rows = np.stack([a, np.full_like(a, 7.0), b, a + b, a], axis=1)
    for rows, rank in (
        (low_rank_rows, 2),
        (generate_anisotropic_vectors(np.ones(6), 4), 3),
    ):
        model = fit_whitening(
            create_embeddings_df(spark, rows.tolist()), n_components=16
        )
        assert len(model.components) == rank
        assert_equals_svd(model, rows, 1e-10)


@pytest.mark.parametrize("n_rows", [0, 30])
def test_reloaded_model_matches_original_on_new_vectors(spark, tmp_path, n_rows):
    rows = generate_anisotropic_vectors([5, 2, 1], 40).tolist()
    outputs = Outputs(spark, str(tmp_path))
    model = fit_whitening(create_embeddings_df(spark, rows[:n_rows]), 2)
    holdout_df = create_embeddings_df(spark, rows[30:])
    model.save(outputs)
    assert (
        whiten(holdout_df, Whitening.load(outputs)).collect()
        == whiten(holdout_df, model).collect()
    )


def test_handles_equal_variances(spark):
    model = fit_whitening(
        create_embeddings_df(spark, [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]])
    )
    assert model.explained == pytest.approx([0.5, 0.5]) and model.identity_error < 1e-14


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 2])
def test_fewer_than_two_distinct_vectors_yield_no_components(spark, vectors):
    embeddings_df = create_embeddings_df(spark, vectors)
    whitened = [
        row.whitened
        for row in whiten(embeddings_df, fit_whitening(embeddings_df)).collect()
    ]
    assert whitened == [vector and [] for vector in vectors]


def test_job_output_has_identity_covariance(spark, medium_dir):
    rows = np.array(
        [
            row.whitened
            for row in jobs.whiten_corpus_embeddings(spark, medium_dir).collect()
        ]
    )
    assert np.cov(rows.T, bias=True) == pytest.approx(np.eye(64), abs=1e-10)
