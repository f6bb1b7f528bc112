"""A training corpus from raw documents: filter, deduplicate, decontaminate, mix, tokenize.

Each stage works on what the one before it kept. All but the last return the
columns of the documents table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fidelis.llm import decontamination, host_rules, mixing, near_duplicates, token_store
from fidelis.session import shared_dir
from fidelis.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and all of hosts that mostly fail."""
    return host_rules.keep_good_documents(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by source weight; a document comes once per pass over its source."""
    return mixing.mix_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token ids and list its documents as they read back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER)
    return token_store.read_token_store(token_store.write_token_store(docs, tokenizer))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one returns."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_dir(spark)}/fidelis/corpus/{uuid.uuid4().hex}"
    for place, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{place}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
