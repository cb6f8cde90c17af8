"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is written as
Parquet and read again as the next stage's ``docs``. All but the last return the columns of
``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import toxicity
from pitwall.llm.decontamination import find_benchmark
from pitwall.llm.near_duplicates import drop_copies
from pitwall.llm.packing import pack
from pitwall.llm.queries import TOXIC, toxicity_model
from pitwall.llm.repeated_passages import cut_repeats
from pitwall.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below the limit."""
    model = toxicity_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score(docs, model, "_toxicity").where(F.col("_toxicity") < TOXIC).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row, that of smallest id, of each group that shares four fifths of its five-word runs."""
    return drop_copies(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds; every document stays."""
    cut = cut_repeats(docs, 50).withColumn("n_chars", F.char_length("text").cast("long"))
    return cut.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that hold no ten consecutive words of a benchmark item."""
    found = find_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), column="_hits")
    return found.where(F.size("_hits.words") == 0).drop("_hits")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all that is left in training batches."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; stage results go to a new shared folder."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
