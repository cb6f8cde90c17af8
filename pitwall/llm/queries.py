"""Corpus jobs over a folder of tables: each takes ``(spark, data_dir)``.

The folder holds ``documents``, ``benchmark``, ``labels`` and ``embeddings`` as
``<name>.parquet``. Every job reads whole tables and returns a row per document (or per
query vector or sequence).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import quality, toxicity
from pitwall.llm.alignment import align
from pitwall.llm.decontamination import find_benchmark
from pitwall.llm.labels import labelled_sample
from pitwall.llm.license_notices import find_licenses
from pitwall.llm.manifest import leaf_digest, lower_cased, manifest
from pitwall.llm.near_duplicates import near_duplicates
from pitwall.llm.ngram_join import ngram_components
from pitwall.llm.packing import pack
from pitwall.llm.repeated_passages import cut_repeats
from pitwall.llm.sharding import place
from pitwall.llm.token_counts import count_tokens
from pitwall.llm.top_k import top_products
from pitwall.session import run_folder

#: Tokens above which a document does not fit the usual model context.
TOKEN_LIMIT = 4096
#: Score from which a document counts as toxic.
TOXIC = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat ten consecutive words of a benchmark item."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark(documents, _table(spark, data_dir, "benchmark"), column="hits")
    n_hit = F.size("hits.words").cast("long")
    return found.select(
        "doc_id",
        "hits.n_words",
        n_hit.alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch and place of every document in training batches with little padding."""
    return pack(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight stable shards of all documents, and where a ninth would take rows from."""
    placed = place(_table(spark, data_dir, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document, by label."""
    found = find_licenses(_table(spark, data_dir, "documents").select("doc_id", "text"), "found")
    labels = F.transform("found.phrases", lambda p: p["label"])
    fuzzy = F.transform("found.notices", lambda n: n["label"])
    n_base = F.size(labels).cast("long")
    best = F.coalesce(F.array_max(F.transform("found.notices", lambda n: n["similarity"])), F.lit(0.0))
    return found.select(
        "doc_id",
        "found.n_words",
        n_base.alias("n_base"),
        F.array_min(F.transform("found.phrases", lambda p: p["word"])).alias("first_word"),
        F.array_max(F.transform("found.phrases", lambda p: p["word"])).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, fuzzy)), ",").alias("labels"),
        F.when(n_base > 0, 1.0).otherwise(best).alias("score"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, in exact integer arithmetic."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, data_dir, "embeddings").where(finite).select(F.col("vec_id").alias("id"), scaled.alias("vector"))
    return top_products(vectors, vectors.where(F.col("id") % 100 == 0), 10)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=2, percent=80)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that links of 85 % equal four-word runs connect; no link is missed."""
    return ngram_components(_table(spark, data_dir, "documents"), shingle_words=4, percent=85)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the 32k piece vocabulary, with a fresh count cache."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(_table(spark, data_dir, "documents"), model, run_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the 50k byte-level tokens of every document line up with its 32k pieces."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align(_table(spark, data_dir, "documents"), *files)[0]


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that stand in an earlier one."""
    cut = cut_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"), 50)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest, proof and verdict of every document; a fifth of them are shown with their text in lower case."""
    shown = F.when(_remainder(5) == 0, leaf_digest(text=lower_cased())).otherwise(leaf_digest())
    return manifest(_table(spark, data_dir, "documents"), shown)


def _remainder(divisor: int) -> Column:
    """Remainder of the CRC-32 of the id as text; it parts learning from held-out documents."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is of good quality, learnt from four fifths of the labels."""
    documents, held_out = _table(spark, data_dir, "documents"), _remainder(5) == 0
    sample = labelled_sample(documents, _table(spark, data_dir, "labels"), "quality", ~held_out, quality.SAMPLE)
    scored = quality.score(documents.select("doc_id", "text"), quality.train(sample))
    return _decided(scored, held_out, 0.3)


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.Model:
    """Learn toxicity from two thirds of the labels."""
    return toxicity.train(labelled_sample(documents, labels, "toxic", _remainder(3) != 1, toxicity.SAMPLE))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is toxic, learnt from two thirds of the labels."""
    documents = _table(spark, data_dir, "documents")
    model = toxicity_model(documents, _table(spark, data_dir, "labels"))
    return _decided(toxicity.score(documents.select("doc_id", "text"), model), _remainder(3) == 1, TOXIC)


def _decided(scored: DataFrame, held_out: Column, least: float) -> DataFrame:
    predicted = (F.col("score") >= least).cast("int")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", predicted.alias("predicted"))
