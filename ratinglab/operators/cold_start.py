"""Cold-start regression that predicts a movie's mean rating from its catalogue metadata."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.catalogue import split_genres, movie_age
from ratinglab.operators.totals import MOVIE_PENALTY, rating_totals
from ratinglab.runtime import verify

# Each threshold reached adds a binary feature, so similar ages share most of their effect.
AGE_THRESHOLDS = (2, 5, 10, 15, 20, 30, 40, 50, 60, 70, 80)

# MLlib requires a vocabulary size. Use the maximum so that no feature is dropped.
MAX_VOCAB_SIZE = 2**31 - 1

# Ridge penalty, expressed as a pseudo-count of movies on which a feature has no effect.
PRIOR_MOVIES = 15.0


def build_movie_examples(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return every catalogue movie with its `traits`, `n`, `mean_rating` and `weight`.

    `held_out` marks a deterministic 25% holdout. Means of few ratings are noisy and get less weight,
    but the weight saturates so that one popular movie cannot dominate the fit.
    """
    genre_features = F.transform(
        F.array_distinct(split_genres()), lambda genre: F.concat(F.lit("is "), genre)
    )
    age_features = F.array_compact(
        F.array(
            F.when(F.col("age").isNull(), "age unknown").otherwise("age known"),
            *(
                F.when(F.col("age") >= threshold, f"aged {threshold}")
                for threshold in AGE_THRESHOLDS
            ),
        )
    )
    movies = catalogue.withColumn("age", movie_age())
    movie_totals = movies.join(
        rating_totals(ratings, "movie_id"), "movie_id", "left"
    ).fillna({"n": 0})
    return movie_totals.select(
        "movie_id",
        F.concat(F.coalesce(genre_features, F.array()), age_features).alias("traits"),
        "n",
        F.try_divide("total", "n").alias("mean_rating"),
        (F.col("n") / (F.col("n") + MOVIE_PENALTY)).alias("weight"),
        (F.md5(F.col("movie_id").cast("string")) < "4").alias("held_out"),
    )


def fit_cold_start(examples: DataFrame) -> PipelineModel:
    """Fit a weighted ridge regression of `mean_rating` on all `traits` of rated movies."""
    total_weight, label_stddev = examples.agg(
        F.sum("weight"), F.stddev_pop("mean_rating")
    ).first()
    verify(bool(total_weight), "There is no rated movie to learn from")
    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=MAX_VOCAB_SIZE
    )
    # MLlib averages the loss and divides the penalty by the label's stddev; regParam cancels both.
    regression = LinearRegression(
        labelCol="mean_rating",
        weightCol="weight",
        regParam=PRIOR_MOVIES * label_stddev / total_weight,
        standardization=False,
        solver="l-bfgs",
    )
    return Pipeline(stages=[vectorizer, regression]).fit(examples)
