"""Test holdout splits and additive models on tables with custom column names."""

import math
from collections import defaultdict

import pytest

from ratinglab import Effect, Outputs, Roles, TableModel, fit_table_model, hold_out
from ratinglab.operators.own_tables import validate_table_model
from ratinglab.runtime import literal_table
from tests.comparison import assert_same_rows, query_reference_sql

SCHEMA = "a BIGINT, b BIGINT, c DOUBLE, d BIGINT, e STRING, f INT"
TAGS = [None, "", "Drama", "drama", "Drama ", "é", "e\u0301"]
PENALTIES = {1: 2.5, 0: 5.5, 4: 3.0, 5: 0.0}


def reference_predictions(dev_rows, validation_rows):
    mu = sum(row[2] for row in dev_rows) / len(dev_rows)
    predictions = dict.fromkeys([*dev_rows, *validation_rows], mu)
    for column, penalty in PENALTIES.items():
        residuals = defaultdict(list)
        for row in dev_rows:
            residuals[row[column]].append(row[2] - predictions[row])
        for row in predictions:
            group_residuals = residuals[row[column]]
            predictions[row] += sum(group_residuals) / (len(group_residuals) + penalty)
    return [
        (*row, predictions[row], abs(row[2] - predictions[row]))
        for row in validation_rows
    ]


@pytest.mark.parametrize(
    ("names", "is_large"),
    [
        (["userId", "my.film id", "n", "bias", "`key`", "split"], False),
        (["movie_id", "user_id", "prediction", "rating", "column_0", "ERROR"], True),
    ],
)
def test_holdout_and_biases_match_reference_with_custom_column_names(
    spark, awkward_dir, tmp_path, request, names, is_large
):
    if is_large:
        request.getfixturevalue("large_data_paths")
    split_rows = defaultdict(list)
    for user, movie, rating, ts, split in query_reference_sql(
        awkward_dir, "nested_splits"
    ):
        row = (user, movie, rating, ts, TAGS[movie % len(TAGS)], (ts or 0) % 2)
        split_rows[split == "validation"].append(row)
    df = literal_table(spark, split_rows[True] + split_rows[False], SCHEMA).toDF(*names)
    effects = [Effect(names[column], penalty) for column, penalty in PENALTIES.items()]
    outputs = Outputs(spark, str(tmp_path))

    scored_df = validate_table_model(df, Roles(*names[:4]), effects, outputs)
    expected = reference_predictions(split_rows[False], split_rows[True])
    assert_same_rows(scored_df, expected)
    added_cols = ["prediction_", "error_"] if is_large else ["prediction", "error"]
    assert (
        scored_df.columns == names + added_cols
        and outputs.read("validation").columns == names
    )
    assert_same_rows(outputs.read("dev"), split_rows[False])
    rmse = math.sqrt(sum(row[-1] ** 2 for row in expected) / len(expected))
    assert outputs.read("score").first().rmse == pytest.approx(rmse)


def test_reloaded_model_scores_requests_and_returns_null_for_unseen_keys(
    spark, tmp_path
):
    valid_rows = [("ann", "x", 10, "tv"), ("bo", "x", 6, None), ("bo", "y", 2, None)]
    invalid_rows = [(None, "x", 9, "tv"), ("cy", "y", None, "tv")]
    df = literal_table(
        spark, valid_rows + invalid_rows, "who STRING, what STRING, pts INT, on STRING"
    )
    roles = Roles("who", "what", "pts", time=None)
    outputs = Outputs(spark, str(tmp_path))
    fit_table_model(df, roles, [Effect("what", 2), Effect("on")]).save(outputs)
    model = TableModel.load(outputs)
    assert (model.roles, model.mu, model.n) == (roles, 6.0, 3)

    # Biases: x = 4 / 4 = 1, y = -4 / 3. Residuals: 3 for tv, -1 and -8/3 for the null device.
    requests = [("tv", "x"), (None, "x"), ("phone", "x"), ("tv", "z")]
    predictions_df = model.predict(
        literal_table(spark, requests, "on STRING, what STRING")
    )
    expected = zip(requests, [10.0, 7 - 11 / 6, None, None], strict=True)
    assert_same_rows(
        predictions_df, [(*request, prediction) for request, prediction in expected]
    )

    dev_df, validation_df = hold_out(df, roles)
    assert_same_rows(dev_df.union(validation_df), valid_rows)
    assert_same_rows(
        roles.ratings(df), [(*row[:2], float(row[2]), None) for row in valid_rows]
    )


def test_empty_table_returns_empty_result(spark, tmp_path):
    empty_df = literal_table(spark, [], SCHEMA)
    outputs = Outputs(spark, str(tmp_path))
    assert (
        validate_table_model(empty_df, Roles(*"abcd"), [Effect("e")], outputs).count()
        == 0
    )


def test_unknown_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="'A' must name exactly one"):
        fit_table_model(literal_table(spark, [], SCHEMA), Roles(*"abcd"), [Effect("A")])
