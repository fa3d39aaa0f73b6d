"""Embedding statistics jobs against a folder of landed tables: (spark, root) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbend.plans import embeddings as em
from riverbend.sources.tables import load


def embedding_vector_stats(spark: SparkSession, root: str) -> DataFrame:
    return em.vector_stats(load(spark, root, "embeddings"))


def embedding_position_stats(spark: SparkSession, root: str) -> DataFrame:
    return em.position_stats(load(spark, root, "embeddings"))
