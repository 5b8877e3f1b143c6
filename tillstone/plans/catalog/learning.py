"""Model-based imputation of category and rating, which have no sensible default value.

Both models are cross-fitted. Products are assigned to folds by id, and each listing is scored by
a model trained only on the other folds. Duplicate listings therefore cannot leak their own label,
and comparing the predictions with the known values measures out-of-sample accuracy.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    greatest,
    least,
    lit,
    lower,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillstone.functions.text import distinct_words, normalize_text
from tillstone.operators.cleaning import fill_missing
from tillstone.operators.joins import lookup
from tillstone.session import run_concurrently
from tillstone.sources.scratch import cached, materialize

LOWEST_RATING, HIGHEST_RATING = 1.0, 5.0

# Smoothing term added to each word's listing count, so that rare words get lower confidence.
_WORD_SMOOTHING = 2
_NUM_RATING_FEATURES = 1024
# Ridge penalty, as a listing count: a feature seen this often has its coefficient roughly halved.
_RATING_REGULARIZATION = 10.0


def predict_categories(raw: DataFrame, folds: int = 5) -> DataFrame:
    """Predict each listing's category from its title.

    The model is a decision list: each word maps to its most frequent category, and a title gets
    the category of its highest-confidence word. The model is a table joined to the titles, so
    neither the vocabulary nor the set of categories has to fit in memory.
    """
    listings_df = raw.select(
        "product_id",
        "title",
        "category",
        _assign_fold(folds),
        normalize_text(col("title")).alias("text"),
    )
    # Add an empty token to every title as a default rule that maps to the most common category.
    word = explode(array_append(distinct_words(col("text")), "")).alias("word")
    titles_df = materialize(listings_df.drop("title").dropna(subset="text").distinct())
    words_df = titles_df.select("category", "fold", word)
    rules_df = materialize(
        _top_category_per_word(words_df.dropna(subset="category"), folds)
    )
    title_words_df = titles_df.select("fold", "text").distinct().select("*", word)
    best_category = F.max(struct("reliability", "category"))["category"]
    predictions_df = (
        lookup(title_words_df, rules_df, ["word", "fold"], sample_from=words_df)
        .groupBy("fold", "text")
        .agg(best_category.alias("predicted_category"))
    )
    fallback = when(col("title").isNotNull(), _fallback_category(titles_df))
    prediction = coalesce("predicted_category", fallback)
    return lookup(listings_df, predictions_df, ["fold", "text"], "left").select(
        "product_id", "title", "category", prediction.alias("predicted_category")
    )


def predict_ratings(raw: DataFrame, folds: int = 3) -> DataFrame:
    """Predict each listing's rating from its seller, category and review words.

    Uses ridge regression on hashed features: each fold is fitted with one fixed-size aggregation,
    and scoring needs no shuffle. Without training data, the prediction is the scale's midpoint.
    """
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=_NUM_RATING_FEATURES,
        binary=True,
    )
    listings_df = hashing_tf.transform(
        fill_missing(raw, {}).select(
            "product_id", "title", "rating", _assign_fold(folds), _rating_terms()
        )
    )
    labelled_df = listings_df.filter(
        col("rating").between(LOWEST_RATING, HIGHEST_RATING)
    )
    with cached(labelled_df.select("fold", "features", "rating")) as train_df:
        models = _fit_out_of_fold_models(train_df, folds)

    prediction = lit((LOWEST_RATING + HIGHEST_RATING) / 2)
    for fold, model in models.items():
        listings_df = model.transform(listings_df)
        fold_prediction = col(model.getPredictionCol())
        prediction = when(col("fold") == fold, fold_prediction).otherwise(prediction)
    clipped = least(greatest(prediction, lit(LOWEST_RATING)), lit(HIGHEST_RATING))
    return listings_df.select(
        "product_id", "title", "rating", F.round(clipped, 3).alias("predicted_rating")
    )


def _assign_fold(folds: int) -> Column:
    return pmod(xxhash64("product_id"), lit(folds)).cast("int").alias("fold")


def _top_category_per_word(labelled_words_df: DataFrame, folds: int) -> DataFrame:
    """Return the most frequent out-of-fold category and its smoothed share, per word and fold."""
    other_folds = array_remove(sequence(lit(0), lit(folds - 1)), col("fold"))
    return (
        labelled_words_df.groupBy("word", "category", "fold")
        .count()
        .withColumn("fold", explode(other_folds))
        .groupBy("word", "category", "fold")
        .agg(F.sum("count").alias("listings"))
        .groupBy("word", "fold")
        .agg(
            F.max(struct("listings", "category"))["category"].alias("category"),
            (F.max("listings") / (F.sum("listings") + _WORD_SMOOTHING)).alias(
                "reliability"
            ),
        )
    )


def _fallback_category(titles_df: DataFrame) -> Column:
    """Return a fallback category for listings whose own fold contains all the labelled products."""
    label = struct("product_id", "category")
    min_max_labels = struct(F.min(label).alias("first"), F.max(label).alias("last"))
    candidates = titles_df.dropna(subset="category").agg(min_max_labels).scalar()

    def exclude_own_label(candidate: Column) -> Column:
        return when(
            ~candidate["product_id"].eqNullSafe(col("product_id")),
            candidate["category"],
        )

    return coalesce(
        exclude_own_label(candidates["first"]), exclude_own_label(candidates["last"])
    )


def _rating_terms() -> Column:
    categorical_terms = [
        concat_ws(":", lit(name), col(name)) for name in ("seller_name", "category")
    ]
    review = lower(coalesce("what_customers_said", lit("")))
    return concat(array(*categorical_terms), distinct_words(review)).alias("terms")


def _fit_out_of_fold_models(
    train_df: DataFrame, folds: int
) -> dict[int, LinearRegressionModel]:
    train_filters = [col("fold") != fold for fold in range(folds)]
    train_sizes = train_df.agg(*map(count_if, train_filters)).first()

    def fit(fold: int) -> LinearRegressionModel:
        regression = LinearRegression(
            labelCol="rating",
            predictionCol=f"estimate{fold}",
            solver="normal",
            standardization=False,
            regParam=_RATING_REGULARIZATION / train_sizes[fold],
        )
        return regression.fit(train_df.filter(train_filters[fold]))

    trainable_folds = [fold for fold in range(folds) if train_sizes[fold] > 0]
    return dict(
        zip(
            trainable_folds,
            run_concurrently(train_df.sparkSession, fit, trainable_folds),
        )
    )
