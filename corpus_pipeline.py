"""From raw documents to token records for training, in five stages.

Each stage reads what the one before it kept, and ``run`` writes every stage's result to the shared folder, so
a lost machine costs a part of one stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablewarden.llm.decontaminate import decontaminate
from tablewarden.llm.jobs import tokenizer_file
from tablewarden.llm.mixing import mixed_documents
from tablewarden.llm.near_duplicates import drop_near_duplicates
from tablewarden.llm.quality import keep_good
from tablewarden.llm.tokens import encode_and_read_back
from tablewarden.session import shared_dir
from tablewarden.sources.tables import table_path


def reject_bad_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the classifier takes for low-quality or toxic."""
    return keep_good(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark passages."""
    return decontaminate(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source up to its target, some of them twice."""
    return mixed_documents(docs)


def write_token_records(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the mix into binary records and return what their reader finds."""
    return encode_and_read_back(docs, shared_dir(spark), tokenizer_file())


STAGES = [
    ("quality", reject_bad_documents),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark leaks", remove_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token records", write_token_records),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder = f"{shared_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
