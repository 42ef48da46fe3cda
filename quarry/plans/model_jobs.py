"""Model jobs: listing price estimates and lead propensity scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import models
from quarry.sources.readers import read_table


def listing_price_model(spark: SparkSession, tables: str) -> DataFrame:
    """Listings without a usable price, with a price estimated from make, model, trim,
    year and mileage by a model trained on the priced listings."""
    return models.listing_price_estimates(read_table(spark, tables, "listings"))


def lead_propensity_model(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored session with its modelled probability of submitting a contact form,
    learned from behaviour before any contact-form event."""
    return models.lead_propensity(read_table(spark, tables, "session_records"))
