"""Held-out quality of the text models and the shape of their outputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewhouse.plans import models


def test_sentiment_model_beats_majority(spark, sf01):
    model, report = models.train_sentiment(spark, sf01)
    assert report.held_out >= 300
    assert report.quality >= 0.70 and report.quality >= report.baseline + 0.05
    texts = models.review_texts(spark, sf01).select("review_id", "text")
    scored = models.score_sentiment(model, texts)
    assert scored.count() == texts.count()
    total = F.col("positive") + F.col("negative") + F.col("neutral") + F.col("mixed")
    assert scored.where(F.abs(total - 1) > 1e-6).count() == 0
    top = F.greatest("positive", "negative", "neutral", "mixed")
    best = (
        F.when(F.col("positive") == top, "POSITIVE").when(F.col("negative") == top, "NEGATIVE")
        .when(F.col("neutral") == top, "NEUTRAL").otherwise("MIXED")
    )
    assert scored.where(best != F.col("sentiment")).count() == 0


def test_star_model_error(spark, sf01):
    model, report = models.train_star_rating(spark, sf01)
    assert report.held_out >= 300
    assert report.quality <= 0.60 < report.baseline
    texts = models.review_texts(spark, sf01).select("review_id", "text")
    predicted = models.predict_stars(model, texts)
    assert predicted.count() == texts.count()
    assert predicted.where(~F.col("predicted_stars").between(1, 5)).count() == 0


def test_quality_report_matches_the_models(spark, sf01):
    rows = {r.model: r for r in models.model_quality(spark, sf01).collect()}
    assert rows["sentiment"].quality >= rows["sentiment"].baseline + 0.05
    assert rows["star_rating"].quality < rows["star_rating"].baseline
    told = models.score_review_sentiment(spark, sf01).schema["sentiment"].metadata
    assert told["held_out"] == rows["sentiment"].held_out and abs(told["quality"] - rows["sentiment"].quality) < 0.02
