"""Merchant matching queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.merchants.entities import resolve_entities
from tallymill.merchants.spelling import cluster_names
from tallymill.sources.tables import read_fact, read_raw


def merchant_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster fact table merchant names linked by single edits, with one canonical spelling each."""
    return cluster_names(read_fact(spark, data_dir))


def merchant_entity_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each merchant name in the raw feed and the fact table to a business entity."""
    raw = read_raw(spark, data_dir)
    fact = read_fact(spark, data_dir)
    return resolve_entities(raw.select("merchant").unionByName(fact.select("merchant")))
