"""Token alignment against a plain version that compares every pair of tokens of a text."""

from __future__ import annotations

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from pitwall.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
RNG = random.Random(3)
WORDS = ["the", "racing", "Überholmanöver", "x1", "日本", "tokenization", "<s>", "<|endoftext|>", "naïve,", "▁", "co-driver's"]
TEXTS = [None, "", " ", "a", "two  spaces", "line\nbreak", "ﬁne", "<0x41>", " leading", "trailing ", "🏁"]
TEXTS += [" ".join(RNG.choices(WORDS, k=RNG.randrange(1, 60))) for _ in range(40)] + ["again and again"] * 3 + ["long word " * 2_000]


def _spans(tokens):
    at, out = 0, []
    for i, piece in tokens:
        out.append((i, at, at + len(piece)))
        at += len(piece)
    return out


def _plain(text):
    """Tokens of both kinds with their bytes' begin and end, in plain Python."""
    a, b = tokenizers.Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    rest = [x for x in range(256) if not (33 <= x <= 126 or 161 <= x <= 172 or x >= 174)]
    byte = {chr(256 + i): x for i, x in enumerate(rest)} | {chr(x): x for x in range(256) if x not in rest}
    first = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids]
    second = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    same = text and b"".join(x for _, x in first) == b"".join(x for _, x in second) == f" {text}".encode()
    return (_spans(first), _spans(second)) if same else ([], [])


def _linked(first, second):
    links, j = [], 0
    for a, s, e in first:
        while j and second[j][1] > s:
            j -= 1
        while second[j][2] <= s:
            j += 1
        k = j
        while k < len(second) and second[k][1] < e:
            links.append((a, second[k][0]))
            k += 1
    return links


def test_alignment_equals_a_plain_version(spark):
    plain = [_plain(text or "") for text in TEXTS]
    links = [_linked(*p) for p in plain]
    count = Counter(x for found in links for x in found)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    expected = []
    for i, ((first, second), found) in enumerate(zip(plain, links, strict=True)):
        ends = sorted({e for *_, e in first} & {e for *_, e in second})
        groups = [([], []) for _ in ends]
        for side, tokens in enumerate((first, second)):
            for token, _, end in tokens:
                groups[bisect_left(ends, end)][side].append(str(token))
        text = ";".join("|".join(map(",".join, g)) for g in groups)
        best, total = sum(count[x] == most[x[1]] for x in found), sum(count[x] for x in found)
        expected.append((i, len(first), len(second), len(ends), len(found), best, total, hashlib.sha256(text.encode()).hexdigest() if text else ""))
    rows = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(TEXTS)], "doc_id long, text string, a int, number int")
    result, pairs = alignment.align(rows.repartition(3), *FILES)
    assert sorted(tuple(r) for r in result.collect()) == expected
    documents = Counter(x for found in links for x in set(found))
    assert {(r.a, r.b): (r.n_documents, r.n_links) for r in pairs.collect()} == {x: (documents[x], n) for x, n in count.items()}


def test_bitmaps_give_back_places_and_times():
    sizes = {(1, 2): 3, (1, 3): 4095, (7, 2): 4096, (50_000, 31_999): 60_000}
    keys = [np.uint64((a << 40) | (b << 16) | i) for (a, b), n in sizes.items() for i in range(n)]
    keys, times = np.array(keys), np.array([1 + i % 6 for i in range(len(keys))])
    found = Counter()
    for batch in alignment.bitmaps(keys, times, 0):
        places, counts = alignment.places_of(batch["documents"])
        pairs = zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["plane"].to_pylist(), strict=True)
        for (a, b, plane), part in zip(pairs, np.split(places, np.cumsum(counts)[:-1]), strict=True):
            found.update({(a << 40) | (b << 16) | int(i): 1 << max(0, plane - 1) for i in part})
    assert found == dict(zip(keys.tolist(), times.tolist(), strict=True))
    assert pa.types.is_binary(batch["documents"].type)


def test_long_white_space_is_encoded():
    v = alignment.vocabularies(*[open(file, "rb").read() for file in FILES])
    text = "a" + " " * 300_000 + "\n\t" * 300_000 + "b"
    assert list(alignment.first_ids(text, v)) == v.first.encode(text, add_special_tokens=False).ids


def test_no_documents(spark):
    result, pairs = alignment.align(spark.createDataFrame([], "doc_id long, text string"), *FILES)
    assert result.count() == pairs.count() == 0
