"""Token counts of texts, kept in a cache of content digests."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.words import slices

_CACHE = "version string, digest binary, n_tokens long"


def _encode(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            for first, texts in slices(batch["text"]):
                counts = [len(ids) for ids in tokenizer.encode(texts.to_pylist(), num_threads=1)]
                digests = batch["digest"].slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([digests, pa.array(counts, pa.int64())], names=["digest", "n_tokens"])

    return run


def count_tokens(documents: DataFrame, model_file: str, cache: str) -> DataFrame:
    """Tokens of every text under a sentencepiece model.

    ``cache`` is a shared folder of counts by digest of text and of model, made if it is
    missing. Only distinct texts that it lacks are encoded, and their counts are added;
    another model never meets the counts of this one. Returns ``doc_id``, ``n_bytes``
    (UTF-8) and ``n_tokens`` per document; a null text counts as an empty one. Begin and
    end marks are not counted.
    """
    spark = documents.sparkSession
    with open(model_file, "rb") as file:
        model = file.read()
    version = hashlib.sha256(model).hexdigest()
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", text.alias("text"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
    spark.createDataFrame([], _CACHE).write.mode("append").parquet(cache)

    def stored() -> DataFrame:
        return spark.read.schema(_CACHE).parquet(cache).where(F.col("version") == version).drop("version")

    misses = texts.select("digest", "text").join(stored(), "digest", "left_anti").dropDuplicates(["digest"])
    counted = misses.mapInArrow(_encode(spark.sparkContext.broadcast(model)), "digest binary, n_tokens long")
    counted.select(F.lit(version).alias("version"), "digest", "n_tokens").write.mode("append").parquet(cache)
    counts = stored().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    sized = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest")
    return sized.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
