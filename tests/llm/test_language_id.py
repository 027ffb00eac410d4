"""Test the language ID model's gradients and its predictions on held-out texts."""

import random
import string
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratinglab.llm import jobs
from ratinglab.llm.kernels import gru
from ratinglab.llm.language_id import (
    TrainingSettings,
    sample_windows,
    fit_language_model,
    identify_languages,
    is_identified,
    label_positions,
    sample_texts,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
)

FAST_TRAINING = TrainingSettings(max_texts=60, n_steps=40, batch_windows=32)


@pytest.fixture(scope="module")
def labelled(spark):
    langs = ["aa"] * 200 + ["bb"] * 20 + ["cc"]
    rows = [
        (n, generate_text(n, 200, lang), lang, None) for n, lang in enumerate(langs)
    ]
    invalid_rows = [
        (900, None, "dd", None),
        (901, "1 2", "dd", None),
        (902, "ka", None, None),
    ]
    return spark.createDataFrame(rows + invalid_rows, DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, FAST_TRAINING)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = gru.Weights(
        *(array.astype(float) for array in gru.init_weights(3, 2, rng))
    )
    windows, text_mask, labels = gru.texts_to_windows(
        pa.array([generate_text(0, 15), generate_text(1, 3, "cc")])
    )

    def compute_loss(perturbed_weights):
        label_probs = gru.forward(perturbed_weights, windows)[
            :, labels, np.arange(len(labels))
        ]
        return -np.log(label_probs.T[text_mask]).mean()

    gradients = gru.compute_gradients(weights, windows, text_mask, labels)
    for name, weight in weights._asdict().items():
        step = 1e-6 * rng.normal(size=weight.shape)
        loss_plus, loss_minus = (
            compute_loss(weights._replace(**{name: weight + sign * step}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (getattr(gradients, name) * step).sum(), rel=1e-5
        )


def reference_probabilities(weights, text):
    """Compute mean language probabilities with a reference GRU that runs one byte at a time."""

    def apply_activation(x):
        return x / np.sqrt(1 + x * x)

    def iter_logits(window, direction):
        state = np.zeros(weights.recurrent.shape[2])
        for byte in window:
            input_proj = np.split(weights.inputs[direction, byte], 3)
            recurrent_proj = np.split(weights.recurrent[direction] @ state, 3)
            update, reset = (
                (1 + apply_activation(input_proj[gate] + recurrent_proj[gate])) / 2
                for gate in (0, 1)
            )
            state = (1 - update) * state + update * apply_activation(
                input_proj[2] + reset * recurrent_proj[2]
            )
            yield weights.outputs[direction] @ state

    text_bytes, logits = text.lower().encode(), []
    for start in range(0, len(text_bytes), gru.WINDOW_BYTES):
        window = text_bytes[start : start + gru.WINDOW_BYTES].ljust(gru.WINDOW_BYTES)
        forward_logits = np.array([*iter_logits(window, 0)])
        backward_logits = np.array([*iter_logits(window[::-1], 1)])
        logits += [*forward_logits + backward_logits[::-1] + weights.bias.T]
    exp_logits = np.exp(logits[: len(text_bytes)])
    return (exp_logits / exp_logits.sum(axis=1, keepdims=True)).mean(axis=0)


def test_predictions_match_reference_implementation(spark, model):
    texts = [
        "Ka",
        "x" * 64,
        f"{generate_text(1, 30)} {generate_text(2, 25, 'bb')}",
        generate_text(3, 40, "cc") + " 12 ka",
    ]
    for row in identify_languages(create_documents_df(spark, texts), model).collect():
        expected = reference_probabilities(model.weights, row.text)
        assert row.lang_pred == model.languages[expected.argmax()]
        assert row.score == pytest.approx(expected.max(), abs=1e-5)


def test_ties_resolve_to_first_language(spark, model):
    zero_weight_model = replace(
        model, weights=gru.Weights(*map(np.zeros_like, model.weights))
    )
    row = identify_languages(
        create_documents_df(spark, [generate_text(0, 9, "cc")]), zero_weight_model
    ).first()
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(1 / 3))


def test_training_caps_row_count_and_samples_windows_across_full_text(spark):
    long_text = " ".join(
        f"{letter * 7}" for letter in string.ascii_lowercase for _ in range(800)
    )
    rows = [
        (0, long_text, "aa", None),
        *((n, generate_text(n, 20, "bb"), "bb", None) for n in range(1, 90)),
    ]
    settings = TrainingSettings(max_texts=20, n_steps=10, batch_windows=50)
    sample_df = sample_texts(spark.createDataFrame(rows, DOCUMENT_SCHEMA), settings)
    assert (
        long_text in {row.text for row in sample_df.collect()}
        and sample_df.count() <= 20
    )
    windows = sample_windows(sample_df, settings).collect()
    assert (
        len(windows) == 500
        and len({row.window for row in windows if row.lang == "aa"}) == 26
    )


def test_rejects_unseen_languages(spark, medium_dir):
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    model = fit_language_model(
        docs_df.where(~jobs.is_held_out()), TrainingSettings(n_steps=60)
    )
    # Synthetic sentences about the weather, plus random noise.
    unseen_texts = [
        "الطقس اليوم جميل جدا والسماء صافية فوق المدينة",
        "今天天气很好，我们一起去公园散步吧。",
        "Сегодня хорошая погода, и мы пойдём гулять в парк.",
        "Ο καιρός σήμερα είναι πολύ καλός.",
        "".join(random.Random(0).choices(string.ascii_lowercase + "     ", k=600)),
    ]
    assert (
        identify_languages(create_documents_df(spark, unseen_texts), model)
        .where(is_identified())
        .isEmpty()
    )
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet").where("quality = 1")
    clean_df = docs_df.join(labels_df, "doc_id").where(
        jobs.is_held_out() & (F.col("n_chars") > 100)
    )
    assert (
        identify_languages(clean_df, model).agg(F.bool_and(is_identified())).first()[0]
    )


def test_classifies_new_texts_including_rare_languages(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    langs = [*SYLLABLES] * 10
    texts = [generate_text(5000 + n, 12, lang) for n, lang in enumerate(langs)]
    rows = collect_sorted_by_id(
        identify_languages(
            create_documents_df(spark, [*texts, texts[1].upper()]), model
        )
    )
    assert [row.lang_pred for row in rows] == [*langs, "bb"]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = collect_sorted_by_id(
        identify_languages(create_documents_df(spark, EDGE_CASE_TEXTS), model)
    )
    assert [row.doc_id for row in rows if row.lang_pred == "und"] == [0, 1, 2, 5]
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1 for row in rows
    )


def test_every_byte_of_long_text_is_labelled_and_contributes_to_score(spark, model):
    prefix = generate_text(1, 30_000, "aa")
    suffix = generate_text(2, 200_000, "bb")
    docs_df = label_positions(
        identify_languages(create_documents_df(spark, [prefix + suffix, None]), model),
        model,
    )
    row, null_text_row = collect_sorted_by_id(docs_df.drop("text"))
    labels = np.array(row.byte_labels)
    assert (
        len(labels) == len((prefix + suffix).encode())
        and null_text_row.byte_labels == []
    )
    assert (labels[: len(prefix)] == 0).mean() > 0.98 and (
        labels[len(prefix) :] == 1
    ).mean() > 0.98
    assert (row.lang_pred, row.score) == (
        "bb",
        pytest.approx((labels == 1).mean(), abs=0.03),
    )


def test_training_is_invariant_to_partitioning_ids_and_duplicates(labelled, model):
    perturbed_df = (
        labelled.union(labelled).withColumn("doc_id", F.lit(0)).repartition(3)
    )
    for actual, expected in zip(
        fit_language_model(perturbed_df, FAST_TRAINING).weights,
        model.weights,
        strict=True,
    ):
        assert np.array_equal(actual, expected)


def test_training_is_robust_to_one_mislabelled_document(spark, labelled):
    mislabelled_df = spark.createDataFrame(
        [(999, generate_text(999, 200), "zz", None)], DOCUMENT_SCHEMA
    )
    model = fit_language_model(
        labelled.union(mislabelled_df), TrainingSettings(n_steps=40, batch_windows=32)
    )
    docs_df = create_documents_df(
        spark, [generate_text(5000 + n, 60) for n in range(20)]
    )
    assert (
        identify_languages(docs_df, model)
        .where("lang_pred = 'aa' AND score > 0.8")
        .count()
        == 20
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs_df = create_documents_df(spark, ["some words"])
    assert identify_languages(docs_df, fit_language_model(docs_df)).first()[-3:] == (
        "und",
        0.0,
        0.0,
    )


def test_job_meets_accuracy_threshold_on_held_out_documents(spark, medium_dir):
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    held_out_df = (
        jobs.predict_document_languages(spark, medium_dir)
        .where("held_out")
        .join(docs_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.97
