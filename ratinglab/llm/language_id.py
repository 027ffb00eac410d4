"""Identifies languages with a small bidirectional recurrent network over bytes.

Spark takes a bounded, balanced sample of the labelled rows and samples the windows for all training
steps from their full texts. The weights (a few thousand parameters) are then shipped to every task,
so prediction needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.columns import sanitize_text, uniform_hash, with_arrow_fields
from ratinglab.llm.kernels import gru
from ratinglab.llm.kernels.gru import UNDETERMINED, WINDOW_BYTES
from ratinglab.llm.kernels.spellings import find_common_trigrams
from ratinglab.operators.lookup import dimension, lookup
from ratinglab.sources.storage import checkpoint


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters.

    The sample contains at most `max_texts` full texts, roughly balanced across languages. Each of
    the `n_steps` steps uses `batch_windows` windows sampled from anywhere in those texts. `n_hidden`
    is the hidden state size per direction; increase it and `n_steps` for dozens of languages.
    """

    max_texts: int = 4000
    n_hidden: int = 10
    n_steps: int = 200
    batch_windows: int = 96
    seed: int = 0


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted model: sorted `languages`, `weights` (if any) and common trigrams (`spellings`)."""

    languages: tuple[str, ...]
    weights: gru.Weights | None
    spellings: np.ndarray


def fit_language_model(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Fit a model on `text` and `lang` only, skipping rows with no label or no letters.

    Duplicate texts count once. The result is independent of row order and partitioning. If there
    are no usable rows, the returned model has no languages.
    """
    sample = sample_windows(sample_texts(docs, settings), settings).toArrow()
    if not sample.num_rows:
        return LanguageModel((), None, np.zeros(0, np.uint32))
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows = gru.bytes_to_windows(sample["window"].combine_chunks())
    hyperparams = settings.n_hidden, settings.n_steps, settings.batch_windows
    weights = gru.train(windows, labels, *hyperparams, settings.seed)
    return LanguageModel(
        tuple(languages), weights, find_common_trigrams(windows.data, labels)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score`, the mean probability over all bytes of `text`.

    The network reads the lower-cased text in consecutive 64-byte windows. Ties resolve to the
    first language. Null texts and texts without letters get `und` with a score of 0, as do all
    texts if the model has no languages.

    The network can only predict languages it was trained on, so `familiarity` is also added: the
    fraction of the text's byte trigrams that are common in at least one of those languages.

    Rows are scored independently. Existing columns are preserved unless they share a name with an
    output column. Empty input produces empty output.
    """
    fields = {"lang_pred": "STRING", "score": "DOUBLE", "familiarity": "DOUBLE"}
    return with_arrow_fields(
        docs, partial(gru.classify, **vars(model)), fields, sanitize_text()
    )


def label_positions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `byte_labels` for locating language changes within a text.

    The column holds an index into `model.languages` for each UTF-8 byte of the lower-cased `text`.
    It is empty if `text` is null or empty.
    """
    if not model.languages:
        raise ValueError("The model knows no language")
    kernel = partial(gru.label_bytes, weights=model.weights)
    return with_arrow_fields(
        docs, kernel, {"byte_labels": "ARRAY<SMALLINT>"}, sanitize_text()
    )


def is_identified(min_score: float = 0.4, min_familiarity: float = 0.5) -> Column:
    """Return a predicate for documents whose language was identified with enough confidence.

    The defaults accept a text split evenly between two trained languages, and reject other scripts
    and random letters. A language closely related to a trained one may be misclassified as it.
    """
    is_confident = (F.col("score") >= min_score) & (
        F.col("familiarity") >= min_familiarity
    )
    return (F.col("lang_pred") != UNDETERMINED) & is_confident


def has_letter() -> Column:
    """Return a predicate for rows whose `text` contains at least one Unicode letter."""
    return sanitize_text().rlike(r"\p{L}")


def sample_texts(docs: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Return a sample stratified by language: `lang`, full `text` and the sampling key `place`."""
    labelled = docs.where(F.col("lang").isNotNull() & has_letter()).select(
        F.col("lang").cast("string").alias("lang"), sanitize_text().alias("text")
    )
    text_hash = uniform_hash(F.col("text"), F.lit(settings.seed))
    # Each language's minimum hash is always sampled, so even the rarest language is represented.
    lang_stats = dimension(
        labelled.groupBy("lang").agg(
            F.approx_count_distinct(text_hash).alias("n_texts"),
            F.min(text_hash).alias("least_draw"),
        ),
        "lang",
    )
    sample_key = (text_hash - F.col("least_draw")) * F.col("n_texts")
    lang_quota = settings.max_texts / max(lang_stats.n_rows, 1)
    candidates = lookup(labelled, lang_stats).select(
        "lang", "text", sample_key.alias("place")
    )
    candidates = checkpoint(candidates.where(F.col("place") <= lang_quota).distinct())
    selected_keys = (
        candidates.select("place", "lang")
        .orderBy("place", "lang")
        .limit(settings.max_texts)
    )
    return dimension(selected_keys, "lang", "place").matching(candidates)


def sample_windows(texts: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Sample the (`lang`, `window`) rows for all training steps from `texts`.

    Each text's windows are randomly ordered, then interleaved across texts at a rate proportional
    to the square root of text length. Longer texts contribute more without dominating the sample.
    """
    starts_expr = f"sequence(1, length(bytes), {WINDOW_BYTES})"
    hash_expr = f"xxhash64({settings.seed}, place, start) AS draw"
    window_expr = f"substring(bytes, start, {WINDOW_BYTES}) AS window"
    permuted_expr = f"sort_array(transform({starts_expr}, start -> struct({hash_expr}, {window_expr}))).window"
    return (
        texts.selectExpr(
            "lang", "place", "explode(array(binary(lower(text)))) AS bytes"
        )
        .selectExpr(
            "lang", "place", "length(bytes) AS n_bytes", f"{permuted_expr} AS windows"
        )
        .selectExpr("lang", "place", "n_bytes", "posexplode(windows) AS (turn, window)")
        .orderBy(F.col("turn") / F.sqrt("n_bytes"), "place", "lang")
        .limit(settings.n_steps * settings.batch_windows)
        .select("lang", "window")
    )
