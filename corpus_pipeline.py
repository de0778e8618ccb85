"""From raw documents to token ids for training, in four stages.

1. Toxic documents are rejected.
2. One document of each group of near-duplicates stays.
3. The sources are mixed to their target weights.
4. The texts are encoded, and decoded again for comparison.

Each stage takes (spark, docs, data folder), where ``docs`` is what the stage
before it has kept, with the columns of the table ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_exposure.llm import bpe, mixing, queries, simhash, toxicity
from fleet_exposure.session import work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents whose toxicity score is below 0.5."""
    model = queries.train_on_labels(docs, queries.read(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity_column(F.col("text"), model) < 0.5)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of SimHash near-duplicates: the one with the smallest id.

    Rows without an id can't be told apart and stay. Of rows that share the
    smallest id of a group one stays.
    """
    groups = simhash.near_duplicates(docs, words=3, radius=3).where("doc_id = component_id")
    kept = groups.groupBy("doc_id").agg(F.count("*").alias("rows")).withColumnRenamed("doc_id", "kept_id")
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("doc_id").alias("own_id"))
    found = whole.join(kept, F.col("own_id") == F.col("kept_id"))
    single = found.where("rows = 1").select("doc")
    repeated = found.where("rows > 1").groupBy("kept_id").agg(F.min("doc").alias("doc")).select("doc")
    return single.union(repeated).union(whole.where("own_id is null").select("doc")).select("doc.*")


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated and shuffled so that sources follow the square roots of their sizes."""
    return mixing.mix_sources(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Rows (doc_id, source, ids, decoded): token ids as little-endian unsigned 32-bit integers, and the text they give."""
    coded = bpe.round_trip_column(F.col("text"), queries.vocabulary(queries.BYTE_VOCABULARY))
    return docs.select("doc_id", "source", coded.alias("coded")).select("doc_id", "source", "coded.*")


STAGES = [
    ("toxicity", without_toxic),
    ("simhash near-duplicates", without_near_duplicates),
    ("source mixing", mixed),
    ("bpe encoding and decoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table ``documents``; each result is written and read again."""
    folder = work_dir(spark, "corpus")
    docs = queries.read(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{k}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
