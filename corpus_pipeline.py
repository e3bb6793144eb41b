"""From raw documents to packed training sequences, in stages that each take what the last one kept."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm import decontaminate, line_templates, packing, quality, simhash
from feira.plans.workspace import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the text rules and the classifier learned from the labelled ones."""
    return quality.good_documents(docs, quality.train_from_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def cut_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines they share with many earlier ones; n_chars follows the text."""
    return line_templates.without_recurring_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not made of benchmark passages to a twentieth or more."""
    return decontaminate.without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of a document in the training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", cut_recurring_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored as Parquet before the next stage reads it."""
    folder = work_dir(spark, "corpus-pipeline", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
