"""Text models learnt from the review table with Spark ML.

* Sentiment: trained on reviews whose externally scored label is unambiguous; scores
  every review with text with a label and four class probabilities, so reviews the
  external scorer never saw get sentiment too.
* Star rating: trained on rated reviews; predicts a 1-5 rating for every review with
  text, taking the median of the predicted rating distribution (the choice that
  minimises the expected absolute error).

Both use lower-cased letter-run tokens, hashed word presence features and
multinomial logistic regression; training and scoring are distributed.  A
random 20% of ids, chosen by a seeded hash, is held out and the held-out quality is
returned in a :class:`ModelReport` and logged.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.operators.tokenize import LETTER_RUN
from reviewhouse.plans.analytics import SENTIMENT_LABELS
from reviewhouse.sources.tables import tables

log = logging.getLogger("reviewhouse.models")

HOLD_OUT_PERCENT = 20
SPLIT_SEED = 17


@dataclass(frozen=True)
class ModelReport:
    """Held-out quality of a model and the simple baseline it is compared with."""

    held_out: int
    quality: float
    baseline: float
    metric: str


def _held_out(id_column: str = "review_id"):
    return F.pmod(F.xxhash64(F.col(id_column), F.lit(SPLIT_SEED)), F.lit(100)) < HOLD_OUT_PERCENT


def review_texts(spark: SparkSession, tables_dir: str, rated_only: bool = False) -> DataFrame:
    """One row per distinct non-NULL review id: its first row in scan order with a
    non-NULL text (and, with ``rated_only``, a rating from 1 to 5)."""
    reviews = tables(tables_dir).read(spark, "reviews").withColumn("__order", F.monotonically_increasing_id())
    if rated_only:
        reviews = reviews.where(F.col("stars").between(1, 5))
    return (
        reviews.where(F.col("review_id").isNotNull() & F.col("text").isNotNull())
        .groupBy("review_id")
        .agg(F.min_by(F.struct("text", "stars"), F.col("__order")).alias("first"))
        .select("review_id", F.col("first.text").alias("text"), F.col("first.stars").alias("stars"))
    )


def _features(num_features: int = 1 << 18) -> list:
    return [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=LETTER_RUN, gaps=False, toLowercase=True),
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_features, binary=True),
    ]


def _fit(train: DataFrame, reg: float) -> PipelineModel:
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", family="multinomial", maxIter=30, regParam=reg, elasticNetParam=0.0
    )
    return Pipeline(stages=[*_features(), lr]).fit(train)


# ---------------------------------------------------------------- sentiment


def sentiment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(review_id, sentiment)`` for ids whose matched non-NULL labels all agree."""
    ts = tables(tables_dir)
    index = ts.read(spark, "review_lines")
    scores = ts.read(spark, "review_scores")
    pairs = index.join(scores, index["_c1"] == scores["line"]).select(
        F.col("_c0").alias("review_id"), "sentiment"
    )
    return (
        pairs.where(F.col("review_id").isNotNull() & F.col("sentiment").isNotNull())
        .groupBy("review_id")
        .agg(F.min("sentiment").alias("lo"), F.max("sentiment").alias("hi"))
        .where(F.col("lo") == F.col("hi"))
        .select("review_id", F.col("lo").alias("sentiment"))
    )


def _label_index():
    labels = F.array(*[F.lit(s) for s in SENTIMENT_LABELS])
    return labels


def train_sentiment(spark: SparkSession, tables_dir: str, reg: float = 0.05) -> tuple[PipelineModel, ModelReport]:
    """Fit the sentiment model on the labelled reviews outside the held-out ids."""
    labelled = sentiment_labels(spark, tables_dir).join(review_texts(spark, tables_dir), "review_id")
    idx = F.array_position(_label_index(), F.col("sentiment")) - 1
    known = labelled.where(F.col("sentiment").isin(*SENTIMENT_LABELS))  # other labels teach nothing
    data = known.withColumn("label", idx.cast("double")).withColumn("held", _held_out()).persist()
    train = data.where(~F.col("held"))
    model = _fit(train, reg)
    scored = model.transform(data.where(F.col("held")))
    majority = (
        train.groupBy("label").count().orderBy(F.col("count").desc(), F.col("label")).select("label").first()
    )
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
        F.avg((F.col("label") == F.lit(majority[0] if majority else -1.0)).cast("double")).alias("base"),
    ).first()
    data.unpersist()
    report = ModelReport(int(stats["n"]), float(stats["acc"] or 0.0), float(stats["base"] or 0.0), "accuracy")
    log.info("sentiment model: held-out %d ids, accuracy %.3f, majority-label share %.3f",
             report.held_out, report.quality, report.baseline)
    return model, report


def score_sentiment(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Label and four class probabilities (summing to 1) for every review text."""
    probs = vector_to_array(F.col("probability"))
    scored = model.transform(texts)
    cols = [
        F.coalesce(F.try_element_at(probs, F.lit(i + 1)), F.lit(0.0)).alias(label.lower())
        for i, label in enumerate(SENTIMENT_LABELS)
    ]
    label = F.element_at(_label_index(), F.col("prediction").cast("int") + 1)
    return scored.select("review_id", label.alias("sentiment"), *cols)


def score_review_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn sentiment from the scored reviews and label every review with text.

    The metadata of column ``sentiment`` holds the model's held-out quality.
    """
    model, report = train_sentiment(spark, tables_dir)
    scored = score_sentiment(model, review_texts(spark, tables_dir).select("review_id", "text"))
    return scored.withMetadata("sentiment", asdict(report))


# ---------------------------------------------------------------- star rating


def train_star_rating(spark: SparkSession, tables_dir: str, reg: float = 0.01) -> tuple[PipelineModel, ModelReport]:
    """Fit the star-rating model on rated reviews outside the held-out ids."""
    texts = review_texts(spark, tables_dir, rated_only=True)
    data = texts.withColumn("label", (F.col("stars") - 1).cast("double")).withColumn("held", _held_out())
    model = _fit(data.where(~F.col("held")), reg)
    scored = predict_stars(model, data.where(F.col("held")).select("review_id", "text", "stars"))
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("predicted_stars") - F.col("stars"))).alias("mae"),
        F.avg(F.abs(F.lit(4) - F.col("stars"))).alias("base"),
    ).first()
    report = ModelReport(int(stats["n"]), float(stats["mae"] or 0.0), float(stats["base"] or 0.0), "mean_absolute_error")
    log.info("star model: held-out %d ids, mean absolute error %.3f (always 4: %.3f)",
             report.held_out, report.quality, report.baseline)
    return model, report


def predict_stars(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Predicted rating: the median of the predicted distribution over 1..5."""
    probs = vector_to_array(F.col("probability"))
    cumulative = F.transform(
        probs, lambda _, i: F.aggregate(F.slice(probs, 1, i + 1), F.lit(0.0), lambda acc, p: acc + p)
    )
    median_index = F.array_position(F.transform(cumulative, lambda c: c >= F.lit(0.5)), F.lit(True))
    keep = [c for c in texts.columns if c != "text"]
    return model.transform(texts).select(*keep, median_index.cast("int").alias("predicted_stars"))


def predict_star_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn ratings from review text and predict one for every review with text.

    The metadata of column ``predicted_stars`` holds the model's held-out quality.
    """
    model, report = train_star_rating(spark, tables_dir)
    predicted = predict_stars(model, review_texts(spark, tables_dir).select("review_id", "text"))
    return predicted.withMetadata("predicted_stars", asdict(report))


def model_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out quality of both models, one row each: ids held out, the quality measure
    (accuracy for sentiment, mean absolute error for ratings) and its simple baseline
    (majority-label share; error of always predicting 4)."""
    _, sentiment = train_sentiment(spark, tables_dir)
    _, stars = train_star_rating(spark, tables_dir)
    rows = [
        ("sentiment", sentiment.metric, sentiment.held_out, sentiment.quality, sentiment.baseline),
        ("star_rating", stars.metric, stars.held_out, stars.quality, stars.baseline),
    ]
    return spark.createDataFrame(rows, "model string, metric string, held_out bigint, quality double, baseline double")
