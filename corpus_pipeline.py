"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before has kept, and
the folder of landed tables.  ``run`` stores the result of each stage and goes
on from there, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.llm import language, near_duplicates, packing, personal_data, quality
from riverbend.llm.jobs import CONTEXT_TOKENS, vocabulary
from riverbend.session import materialize
from riverbend.sources.tables import load


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts that are too short, repetitive, or far from the others of their language and source."""
    return quality.good_documents(docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without a clear language."""
    return language.documents_in_known_languages(docs, language.train_on(docs, F.lit(True)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def take_out_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    return personal_data.redacted_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give each document, or each piece of a long one, its place in a training batch."""
    return packing.pack_texts(docs, vocabulary("word_bpe_49k.json"), longest=CONTEXT_TOKENS)


STAGES = [
    ("quality rules", keep_good_texts),
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("personal data", take_out_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the landed documents and return the packed sequences."""
    docs = load(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
