"""From raw documents to training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake.llm.decontamination import drop_contaminated
from martlake.llm.ngram_join import drop_near_duplicates
from martlake.llm.packing import pack
from martlake.llm.personal_data import mask_personal_data
from martlake.llm.quality_rules import keep_good
from martlake.session import fresh_dir
from martlake.sources.extracts import read_extract


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the learnt quality rules reject."""
    return keep_good(docs, read_extract(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return drop_contaminated(docs, read_extract(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into training sequences."""
    return pack(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of the folder; returns the packed pieces."""
    docs = read_extract(spark, folder, "documents")
    work = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
