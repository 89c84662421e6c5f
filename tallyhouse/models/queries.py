"""Entry points that train and apply the models on the tables in an archive directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import donors, filers, linkage
from tallyhouse.sources.tables import read_table, read_tables


def link_donor_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a donor ID to each individual contribution using match rules learned from the labelled rows."""
    return linkage.link_donor_records(read_table(spark, data_dir, "contrib"))


def predict_donor_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each individual donor in 2013 gives again in 2014."""
    return donors.predict_donor_return(read_table(spark, data_dir, "contrib"))


def recommend_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five filers to each individual donor, based on what similar donors support."""
    return donors.recommend_filers(read_table(spark, data_dir, "contrib"))


def predict_filer_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each filer's party from its donors."""
    return filers.predict_filer_party(*read_tables(spark, data_dir, "filer", "contrib"))


def segment_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster filers into six segments by the sources of their itemised contributions."""
    return filers.segment_filers(read_table(spark, data_dir, "contrib"))


def forecast_fundraising(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast itemised cash for each full report in 2014, alongside the reported amount."""
    return filers.forecast_fundraising(
        *read_tables(spark, data_dir, "filer", "contrib")
    )
