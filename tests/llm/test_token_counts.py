"""Token counts and their cache. The texts are made up for the test."""

from __future__ import annotations

import os

import sentencepiece

from pitwall.llm.token_counts import count_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [None, "", " ", "one", "One  two\n", "日本 <s> 🏁", "one", "word " * 50_000]


def test_counts_equal_the_library_and_known_texts_are_not_encoded_again(spark, scratch):
    encoder = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    expected = [(i, len((t or "").encode()), len(encoder.encode(t or ""))) for i, t in enumerate(TEXTS)]
    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    cache, sizes = f"{scratch}/cache", []
    for rows in (documents.where("doc_id < 6"), documents, documents):
        found = count_tokens(rows, MODEL, cache).collect()
        assert sorted(map(tuple, found)) == [e for e in expected if len(found) == len(TEXTS) or e[0] < 6]
        sizes.append(spark.read.parquet(cache).count())
    assert sizes == [5, 6, 6]
    assert count_tokens(documents.limit(0), MODEL, cache).count() == 0
