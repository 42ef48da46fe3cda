"""Models are checked on held-out data against simple baselines."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from quarry.operators import models


def test_price_model_beats_mean(spark, tables):
    listings = spark.read.parquet(f"{tables}/listings.parquet")
    priced = models.listing_features(listings).filter(F.col("price_value").isNotNull())
    train, test = priced.randomSplit([0.8, 0.2], seed=7)
    model = models.train_price_model(train.select(*listings.columns))
    scored = models.score_prices(model, test.select(*listings.columns)) \
        .withColumn("pv", models.positive_number(F.col("price")))
    base = train.agg(F.avg(F.log("price_value"))).first()[0]
    r = scored.agg(F.avg((F.log("predicted_price") - F.log("pv")) ** 2).alias("model"),
                   F.avg((F.lit(base) - F.log("pv")) ** 2).alias("base")).first()
    assert r.model < 0.5 * r.base


def test_unpriced_listings_are_scored(spark, small_tables):
    listings = spark.read.parquet(f"{small_tables}/listings.parquet")
    out = models.listing_price_estimates(listings)
    assert out.count() == listings.filter(models.positive_number(F.col("price")).isNull()).count()
    assert out.filter(F.col("predicted_price").isNull() | (F.col("predicted_price") <= 0)).count() == 0


def test_lead_model_ranks_better_than_chance(spark, tables):
    recs = spark.read.parquet(f"{tables}/session_records.parquet")
    feats = models.lead_features(recs)
    train, test = feats.randomSplit([0.7, 0.3], seed=3)
    scored = models.score_leads(models.train_lead_model(train), test) \
        .select(F.col("submitted").cast("double").alias("submitted"), F.col("propensity").alias("score"))
    assert BinaryClassificationEvaluator(labelCol="submitted", rawPredictionCol="score").evaluate(scored) > 0.6


def test_lead_features_do_not_tell_how_long_a_session_was(spark, tables):
    recs = spark.read.parquet(f"{tables}/session_records.parquet")
    sizes = recs.select(F.col("key").alias("user_id"), F.size("value.events").alias("n"),
                        F.exists("value.events", lambda e: e["event_subtype"] == "CONTACT_FORM").alias("form"))
    rows = models.lead_features(recs).join(sizes, "user_id").where("n > 0 and not coalesce(form, false)")
    r = rows.agg(F.count_if(F.col("f_events") >= F.col("n")).alias("whole"), F.avg(F.col("f_events") / F.col("n")).alias("share"),
                 F.avg((F.col("n") - 1) / 2 / F.col("n")).alias("even")).first()
    assert r.whole == 0 and abs(r.share - r.even) < 0.04  # as if each event were as likely to be the cut
