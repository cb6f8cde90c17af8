"""How the tokens of two tokenizers line up over a corpus, by inverted pair bitmaps.

Two tokens are linked where their bytes overlap. A pair of token ids has, for each block of
documents, a compressed bitmap of the documents that link it, and further bitmaps, its
planes, for the binary digits of how often beyond the first time. Bitmaps of a pair never
overlap between tasks, so OR-merging them adds up: their set bits give the pair's
documents, and with the planes' weights its links. The same bitmaps then serve as postings
that carry the pair's score back to its documents, so a text is encoded only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.groups import materialise
from pitwall.llm.words import slices

#: Documents of one bitmap; a place takes 16 bits.
BLOCK = 1 << 16
#: Bytes of a bitmap with one bit for each document. One of fewer bytes lists the places of its set bits.
PLAIN_BYTES = BLOCK // 8
#: Entries that a task gathers before it writes bitmaps; bounds its memory.
GATHERED = 4_000_000

#: How byte-level vocabularies part a text before they merge bytes.
SPLITS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_ENCODED = "number long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_POSTINGS = "a long, b long, block long, plane int, documents binary"


class Vocabularies(NamedTuple):
    """Both tokenizers (the first also in a faster form), the bytes of their tokens, and their ids as text with what may follow them."""

    first: tokenizers.Tokenizer
    fast: tiktoken.Encoding
    second: sentencepiece.SentencePieceProcessor
    first_bytes: pa.Array
    second_bytes: pa.Array
    labels: pa.Array


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable Latin-1
    characters for themselves, then those from U+0100 on for the other bytes."""
    own = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def vocabularies(first: bytes, second: bytes) -> Vocabularies:
    a, b = tokenizers.Tokenizer.from_buffer(first), sentencepiece.SentencePieceProcessor(model_proto=second)
    a.encode_special_tokens = True
    letters, special = _byte_letters(), a.get_added_tokens_decoder()
    ranks = {bytes(letters[c] for c in token): i for token, i in a.get_vocab().items() if i not in special}
    fast = tiktoken.Encoding("first", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={})
    size = a.get_vocab_size()
    a_bytes = [b""] * size
    for token, i in ranks.items():
        a_bytes[i] = token
    pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    labels = [f"{i}{end}" for ends, count in ((",|", size), (",;", len(pieces))) for end in ends for i in range(count)]
    return Vocabularies(a, fast, b, pa.array(a_bytes, pa.large_binary()), pa.array(b_bytes, pa.large_binary()), pa.array(labels, pa.large_binary()))


def _flat(lists: list) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, and how many each has."""
    return np.concatenate([np.zeros(0, np.int64), *[np.asarray(ids, np.int64) for ids in lists]]), np.array([len(ids) for ids in lists])


def first_ids(text: str, v: Vocabularies) -> list[int] | np.ndarray:
    """Ids of the first tokenizer. The fast form gives up on very long white space, where the other takes over."""
    try:
        return v.fast.encode_to_numpy(text, disallowed_special=())
    except ValueError:
        return v.first.encode(text, add_special_tokens=False).ids


def _joined(table: pa.Array, ids: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The bytes of some entries end to end, and where each begins and the last ends."""
    taken = table.take(pa.array(ids))
    offsets = np.frombuffer(taken.buffers()[1], np.int64)[: len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
    return memoryview(taken.buffers()[2] or b"").cast("B"), offsets


class Aligned(NamedTuple):
    """Per text the numbers of tokens, groups and links and the digest of its groups; per link its text and ids."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    digests: list[str]
    text: np.ndarray
    a: np.ndarray
    b: np.ndarray


def align_texts(texts: list[str | None], v: Vocabularies) -> Aligned:
    """Encode texts with both tokenizers and link tokens whose bytes overlap.

    Texts that are null or empty, or that a tokenizer doesn't give back byte for byte, have no tokens.
    """
    spaced = [f" {t}" if t else "" for t in texts]
    a, n_a = _flat([first_ids(text, v) for text in spaced])
    b, n_b = _flat(v.second.encode([t or "" for t in texts], num_threads=1))
    whole = np.zeros(len(texts), bool)
    (a_data, a_at), (b_data, b_at) = _joined(v.first_bytes, a), _joined(v.second_bytes, b)
    a_cuts, b_cuts = a_at[np.append(0, np.cumsum(n_a))], b_at[np.append(0, np.cumsum(n_b))]
    for i, text in enumerate(spaced):
        wanted = text.encode()
        whole[i] = wanted == a_data[a_cuts[i] : a_cuts[i + 1]] == b_data[b_cuts[i] : b_cuts[i + 1]]
    a_sizes, b_sizes = np.diff(a_at)[np.repeat(whole, n_a)], np.diff(b_at)[np.repeat(whole, n_b)]
    a, b, n_a, n_b = a[np.repeat(whole, n_a)], b[np.repeat(whole, n_b)], n_a * whole, n_b * whole

    # Bit 0 marks bytes that end a token of the first tokenizer, bit 1 of the second.
    marks = np.zeros(int(a_sizes.sum()), np.uint8)
    marks[np.cumsum(a_sizes) - 1] |= 1
    marks[np.cumsum(b_sizes) - 1] |= 2
    text_ends = np.cumsum(np.diff(a_cuts) * whole)
    cuts = np.flatnonzero(marks)
    ends_a, ends_b, ends_both = marks[cuts] & 1 > 0, marks[cuts] & 2 > 0, marks[cuts] == 3
    link_a, link_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
    text = np.searchsorted(text_ends, cuts, side="right")
    group = np.cumsum(ends_both) - ends_both

    # A group's ids are its first tokens, then its second ones, each with the sign that follows it.
    a_group, b_group = group[ends_a], group[ends_b]
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = a + len(v.first_bytes) * ends_both[ends_a]
    second = 2 * len(v.first_bytes) + b + len(v.second_bytes) * ends_both[ends_b]
    order[np.arange(len(b)) + np.searchsorted(a_group, b_group, side="right")] = second
    listed, at = _joined(v.labels, order)
    bounds = at[np.append(0, np.cumsum(n_a + n_b))]
    digests = [sha256(listed[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(bounds[:-1], bounds[1:], strict=True)]
    count = len(texts)
    n_groups, n_links = np.bincount(text[ends_both], minlength=count), np.bincount(text, minlength=count)
    return Aligned(n_a, n_b, n_groups, n_links, digests, text, a[link_a], b[link_b])


def bitmaps(keys: np.ndarray, times: np.ndarray, block: int) -> Iterator[pa.RecordBatch]:
    """Bitmaps of a block from sorted keys (24 bits of each id, 16 of the place) and how often each is linked.

    Plane 0 has every document of a pair; plane p those with bit p - 1 set in the times beyond one.
    """
    plane, rest = 0, np.ones(len(keys), np.int64)
    while len(keys):
        chosen = keys[rest & 1 > 0]
        if len(chosen):
            pairs = chosen >> np.uint64(16)
            begins = np.append(np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])), len(chosen))
            places = (chosen & np.uint64(0xFFFF)).astype(np.uint16)
            pairs = pairs[begins[:-1]]
            full = np.flatnonzero(np.diff(begins) * 2 >= PLAIN_BYTES)
            if len(full):
                packed = [places[s:e].tobytes() for s, e in zip(begins[:-1], begins[1:], strict=True)]
                for i in full:
                    bits = np.zeros(BLOCK, np.uint8)
                    bits[places[begins[i] : begins[i + 1]]] = 1
                    packed[i] = np.packbits(bits).tobytes()
                documents = pa.array(packed, pa.binary())
            else:
                buffers = [None, pa.py_buffer((begins * 2).astype(np.int32)), pa.py_buffer(places)]
                documents = pa.Array.from_buffers(pa.binary(), len(pairs), buffers)
            yield _rows(
                a=(pairs >> np.uint64(24)).astype(np.int64),
                b=(pairs & np.uint64(0xFFFFFF)).astype(np.int64),
                block=np.full(len(pairs), block),
                plane=np.full(len(pairs), plane, np.int32),
                documents=documents,
            )
        if plane == 0:
            rest, plane = times - 1, 1
        else:
            rest, plane = rest >> 1, plane + 1
        keys, rest = keys[rest > 0], rest[rest > 0]


def places_of(documents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Places of the set bits of several bitmaps end to end, and how many each has."""
    sizes = pc.binary_length(documents).to_numpy(zero_copy_only=False)
    if (sizes < PLAIN_BYTES).all():
        return np.frombuffer(b"".join(documents.to_pylist()), np.uint16), sizes // 2
    parts = [
        np.flatnonzero(np.unpackbits(np.frombuffer(x, np.uint8))) if len(x) == PLAIN_BYTES else np.frombuffer(x, np.uint16)
        for x in documents.to_pylist()
    ]
    return np.concatenate(parts), np.array([len(p) for p in parts])


_SCHEMA = pa.schema(
    [(n, pa.int64()) for n in ("number", "doc_id", "n_a", "n_b", "n_groups", "n_links")]
    + [("groups_sha256", pa.string()), ("a", pa.int64()), ("b", pa.int64()), ("block", pa.int64()), ("plane", pa.int32()), ("documents", pa.binary())]
)


def _rows(**columns) -> pa.RecordBatch:
    """A batch of either kind of row; columns of the other kind are null."""
    arrays = {name: column if isinstance(column, pa.Array) else pa.array(column) for name, column in columns.items()}
    size = len(next(iter(arrays.values())))
    return pa.RecordBatch.from_arrays([arrays[f.name].cast(f.type) if f.name in arrays else pa.nulls(size, f.type) for f in _SCHEMA], schema=_SCHEMA)


def _encode(first, second):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabularies(first.value, second.value)
        held: list[tuple[np.ndarray, np.ndarray]] = []
        current = None

        def flush() -> Iterator[pa.RecordBatch]:
            if held:
                keys, times = (np.concatenate(x) for x in zip(*held, strict=True))
                held.clear()
                order = np.argsort(keys)
                yield from bitmaps(keys[order], times[order], current)

        for batch in batches:
            for start, texts in slices(batch["text"]):
                numbers = batch["number"].slice(start, len(texts)).to_numpy()
                found = align_texts(texts.to_pylist(), v)
                yield _rows(
                    number=numbers,
                    doc_id=batch["doc_id"].slice(start, len(texts)),
                    n_a=found.n_a,
                    n_b=found.n_b,
                    n_groups=found.n_groups,
                    n_links=found.n_links,
                    groups_sha256=found.digests,
                )
                keys = (found.a.astype(np.uint64) << np.uint64(40)) | (found.b.astype(np.uint64) << np.uint64(16))
                keys |= (numbers % BLOCK).astype(np.uint64)[found.text]
                blocks = (numbers // BLOCK)[found.text]
                for block in np.unique(blocks):
                    if block != current or sum(len(k) for k, _ in held) > GATHERED:
                        yield from flush()
                    current = int(block)
                    held.append(np.unique(keys[blocks == block], return_counts=True))
        yield from flush()

    return run


def _deliver(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up, for each document of a block, what its pairs score. Rows come sorted by block."""
    current, total, best = None, np.zeros(BLOCK, np.int64), np.zeros(BLOCK, np.int64)

    def sums() -> Iterator[pa.RecordBatch]:
        at = np.flatnonzero(total)
        if len(at):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at + current * BLOCK, best[at], total[at])], ["number", "n_best", "count_sum"])
            total[:], best[:] = 0, 0

    for batch in batches:
        blocks = batch["block"].to_numpy()
        cuts = np.flatnonzero(np.diff(blocks)) + 1
        for begin, end in zip([0, *cuts], [*cuts, len(blocks)], strict=True):
            if begin == end:
                continue
            if blocks[begin] != current:
                yield from sums()
                current = int(blocks[begin])
            part = batch.slice(begin, end - begin)
            places, sizes = places_of(part["documents"])
            weight = part["weight"].to_numpy()
            np.add.at(total, places, np.repeat(weight * part["count"].to_numpy(), sizes))
            np.add.at(best, places, np.repeat(weight * part["best"].to_numpy(), sizes))
    yield from sums()


def _set_bits() -> Column:
    size = F.octet_length("documents")
    return F.when(size == PLAIN_BYTES, F.bitmap_count("documents")).otherwise(F.expr("octet_length(documents) div 2"))


def _weight() -> Column:
    return F.expr("shiftleft(1L, greatest(plane - 1, 0))")


def pair_counts(postings: DataFrame) -> DataFrame:
    """``n_documents`` that link a pair of ids, and its ``n_links``, from its bitmaps."""
    return postings.groupBy("a", "b").agg(
        F.sum(F.when(F.col("plane") == 0, _set_bits())).alias("n_documents"), F.sum(_set_bits() * _weight()).alias("n_links")
    )


def align(documents: DataFrame, first_file: str, second_file: str) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of a byte-level BPE (``tokenizers`` file, ids in order of merging) with those of a sentencepiece model.

    Both tokenizers see a space before the text. Reads ``doc_id`` and ``text`` and returns
    two tables. The first has a row per document: ``doc_id``, tokens ``n_a`` and ``n_b``, ``n_groups`` (parts
    between places where both end a token), ``n_links``, ``n_best`` (links of the pair that its second id is
    in most often, with ties), ``count_sum`` (links of the corpus that share the pair, summed over the document's links)
    and ``groups_sha256``. The second has a row per pair of ids: ``a``, ``b``, ``n_documents``, ``n_links``.

    A null or empty text, or one that a tokenizer changes (double spaces, for some), has no
    tokens and zeros. Rows that repeat each count. An empty table gives two empty ones.
    """
    spark = documents.sparkSession
    files = []
    for path in (first_file, second_file):
        with open(path, "rb") as file:
            files.append(spark.sparkContext.broadcast(file.read()))
    rows = documents.select(F.monotonically_increasing_id().alias("number"), F.col("doc_id").cast("long"), "text")
    encoded = materialise(rows.mapInArrow(_encode(*files), f"{_ENCODED}, {_POSTINGS}"))
    postings = encoded.where("a IS NOT NULL").select("a", "b", "block", "plane", "documents")
    pairs = materialise(pair_counts(postings))
    most = pairs.groupBy("b").agg(F.max("n_links").alias("most"))
    scores = pairs.join(most, "b").select("a", "b", F.col("n_links").alias("count"), (F.col("n_links") == F.col("most")).cast("long").alias("best"))
    scored = postings.join(scores, ["a", "b"]).select("block", _weight().alias("weight"), "documents", "count", "best")
    sums = scored.repartition("block").sortWithinPartitions("block").mapInArrow(_deliver, "number long, n_best long, count_sum long")
    texts = encoded.where("a IS NULL").select(*[c.split()[0] for c in _ENCODED.split(", ")])
    result = texts.join(sums, "number", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )
    return result, pairs
