"""Turn a table of raw documents into packed training sequences, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and works on all rows that the one before it kept. All
but the last return the columns of ``documents``. An empty table passes through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespulse.llm.decontamination import remove_contaminated
from salespulse.llm.holdout import held_out
from salespulse.llm.jaccard_join import keep_one_per_group
from salespulse.llm.language_id import keep_known_languages, train_language_model
from salespulse.llm.packing import pack_documents
from salespulse.llm.personal_data import remove_personal_data
from salespulse.session import work_dir


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or with no clear language. Learns from the labelled ones."""
    return keep_known_languages(docs, train_language_model(docs.where(~held_out())))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return keep_one_per_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten or more consecutive words of a benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take personal data out of the texts; ``n_chars`` follows the new text."""
    return remove_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the token ids of what is left into sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", keep_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is kept as Parquet in a folder of this run."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
