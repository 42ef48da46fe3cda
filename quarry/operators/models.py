"""Learned models: a listing price estimate and a lead (contact-form submission) propensity.

Both are Spark ML estimators: feature extraction is DataFrame code, training is distributed
(tree-aggregated gradients), and scoring is a per-row projection with no shuffle.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import uniform_draw
from quarry.operators.sessions import record_sessions, session_type_column
from quarry.operators.vehicles import positive_number
from quarry.schemas import EVENT_SUBTYPES, EVENT_TYPES

PRICE_CATEGORIES = ["make_key", "model_key", "trim_key"]
# Makes, models and trims are hashed into this many features, however many there are.
CATEGORY_FEATURES = 1 << 13
# Seed of the points at which sessions without a contact form are cut.
CUT_SEED = 29


# ---------------------------------------------------------------- listing prices

def _category(c: str):
    """Case-folded, trimmed category text; missing values share one named level."""
    v = F.lower(F.trim(F.col(c)))
    return F.when(F.coalesce(v, F.lit("")).isin("", "null"), F.lit("(missing)")).otherwise(v)


def listing_features(listings: DataFrame) -> DataFrame:
    """Model inputs of listings: case-folded make, model and trim, numeric year and
    mileage, and ``price_value`` (null when the price is not usable)."""
    return listings.select(
        "*",
        _category("make").alias("make_key"),
        _category("model").alias("model_key"),
        _category("trim").alias("trim_key"),
        F.trim("year").try_cast("double").alias("year_value"),
        positive_number(F.col("mileage")).alias("mileage_value"),
        positive_number(F.col("price")).alias("price_value"),
    )


def price_estimator(reg_param: float = 0.01) -> Pipeline:
    """Linear model of log price on hashed make, model and trim, year and mileage."""
    hasher = FeatureHasher(inputCols=PRICE_CATEGORIES, outputCol="categories", numFeatures=CATEGORY_FEATURES)
    imputer = Imputer(inputCols=["year_value", "mileage_value"], outputCols=["year_f", "mileage_f"])
    assembler = VectorAssembler(inputCols=["categories", "year_f", "mileage_f"],
                                outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="log_price", regParam=reg_param,
                          elasticNetParam=0.0, maxIter=100, solver="l-bfgs")
    return Pipeline(stages=[hasher, imputer, assembler, lr])


def train_price_model(listings: DataFrame) -> PipelineModel:
    """Fit the price model on listings with a usable positive price."""
    train = listing_features(listings).filter(F.col("price_value").isNotNull()) \
        .withColumn("log_price", F.log("price_value"))
    return price_estimator().fit(train)


def score_prices(model: PipelineModel, listings: DataFrame) -> DataFrame:
    """Add ``predicted_price`` to listings."""
    scored = model.transform(listing_features(listings))
    return scored.withColumn("predicted_price", F.round(F.exp("prediction"), 2))


def listing_price_estimates(listings: DataFrame) -> DataFrame:
    """Train on priced listings and estimate prices of listings without a usable price."""
    model = train_price_model(listings)
    unpriced = listings.filter(positive_number(F.col("price")).isNull())
    return score_prices(model, unpriced).select(
        "vin", "event", "event_time", "year", "make", "model", "trim", "price", "mileage", "predicted_price")


# ---------------------------------------------------------------- lead propensity

def _count_where(pred):
    return lambda e: F.coalesce(pred(e), F.lit(False))


def lead_features(records: DataFrame) -> DataFrame:
    """Per stored session: its behaviour up to a point, and the label ``submitted`` (the session is
    typed submitter).

    The point is the first contact-form event. A session without one is cut at an event drawn by its
    user's id, since its whole length would tell that no form followed. Features are counts of each event type and each other subtype among the events before
    that point, their number and distinct vehicles, and the share with a
    free history report.
    """
    s = record_sessions(records).withColumn("events", F.coalesce("events", F.array()))
    cut = F.array_position(F.transform("events", lambda e: F.coalesce(e["event_subtype"] == "CONTACT_FORM",
                                                                      F.lit(False))), True)
    drawn = F.floor(uniform_draw(CUT_SEED, F.col("user_id")) * F.size("events")).cast("int")
    prefix = F.slice("events", F.lit(1), F.when(cut > 0, cut.cast("int") - 1).otherwise(drawn))
    s = s.withColumn("prefix", prefix)
    cols = [F.size("prefix").cast("double").alias("f_events"),
            F.size(F.array_distinct(F.transform("prefix", lambda e: e["vin"]))).cast("double").alias("f_vins"),
            F.coalesce(F.size(F.filter("prefix", _count_where(lambda e: e["free_carfax_report"])))
                       / F.greatest(F.size("prefix"), F.lit(1)), F.lit(0.0)).alias("f_report_share")]
    for t in EVENT_TYPES:
        cols.append(F.size(F.filter("prefix", _type_is(t))).cast("double").alias(f"f_type_{t.lower()}"))
    for sub in EVENT_SUBTYPES:
        if sub != "CONTACT_FORM":
            cols.append(F.size(F.filter("prefix", _subtype_is(sub))).cast("double").alias(f"f_sub_{sub.lower()}"))
    label = (session_type_column(F.col("events")) == "submitter").cast("double").alias("submitted")
    return s.select("user_id", label, *cols)


def _type_is(t: str):
    return lambda e: F.coalesce(e["event_type"] == t, F.lit(False))


def _subtype_is(sub: str):
    return lambda e: F.coalesce(e["event_subtype"] == sub, F.lit(False))


def lead_estimator(feature_cols: list[str]) -> Pipeline:
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="submitted", regParam=0.01, maxIter=100)
    return Pipeline(stages=[assembler, lr])


def train_lead_model(features: DataFrame) -> PipelineModel:
    cols = [c for c in features.columns if c.startswith("f_")]
    return lead_estimator(cols).fit(features)


def score_leads(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``user_id, submitted, propensity``: the modelled probability of a submission.

    The logistic score is written as a built-in expression over the fitted coefficients,
    so scoring stays in generated code with no model object shipped to the tasks.
    """
    assembler, lr = model.stages[0], model.stages[-1]
    margin = F.lit(float(lr.intercept))
    for name, weight in zip(assembler.getInputCols(), lr.coefficients.toArray()):
        margin = margin + F.lit(float(weight)) * F.col(name)
    return features.select("user_id", F.col("submitted").cast("boolean").alias("submitted"),
                           (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("propensity"))


def lead_propensity(records: DataFrame) -> DataFrame:
    """Train on all stored sessions and score each of them."""
    features = lead_features(records)
    return score_leads(train_lead_model(features), features)
