"""License notices in documents, found in spite of a few wrong, missing or extra characters.

If a notice occurs with at most k edits and is cut into k + 1 pieces, one piece occurs
unchanged. The pieces are searched as plain strings; only around their places does the
fuzzy matching of the ``regex`` library check the whole notice.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Exact phrases and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices that are searched with edits, as words in lower case, and their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "this work is licensed under the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under a creative commons attribution": "cc",
}
#: Edits allowed in a phrase that stands alone: two letters of "license" are often swapped.
PHRASE_EDITS = 2
#: Beginnings of phrases that must be exact, as one edit makes other words of them ("omit", "it").
EXACT = ("mit ",)
#: Characters of a notice for each edit allowed in it.
CHARACTERS_PER_EDIT = 15

#: Bytes to bytes: A-Z in lower case, and a space for all that is in no word.
_PLAIN = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x61 <= b <= 0x7A or 0x30 <= b <= 0x39 else 0x20
    for b in range(256)
)


class Notice(NamedTuple):
    text: bytes
    label: str
    edits: int
    pieces: list[tuple[int, bytes]]
    pattern: regex.Pattern


def prepare(text: str, label: str, edits: int | None = None) -> Notice:
    """A notice with its allowed edits, exact pieces (offset and text) and fuzzy pattern."""
    body = text.encode()
    edits = len(body) // CHARACTERS_PER_EDIT if edits is None else edits
    exact = next((e.encode() for e in EXACT if text.startswith(e)), b"")
    cuts = [len(body) * i // (edits + 1) for i in range(edits + 2)]
    pieces = [(0, exact)] if exact else [(a, body[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    fuzzy = regex.escape(body[len(exact) :], literal_spaces=True)
    pattern = regex.compile(rb"(?b)(?<![^ ])%b(?:%b){e<=%d}(?![^ ])" % (exact, fuzzy, edits))
    return Notice(body, label, edits, pieces, pattern)


def _places(text: bytes, part: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def find_notice(text: bytes, notice: Notice) -> Iterator[tuple[int, int, int]]:
    """Begin, end and edits of the occurrences in plain text, left to right."""
    seeds = sorted({max(0, at - offset - notice.edits) for offset, piece in notice.pieces for at in _places(text, piece)})
    done = 0
    for begin in seeds:
        if begin + len(notice.text) < done:
            continue
        end = min(len(text), begin + len(notice.text) + 3 * notice.edits + 1)
        if match := notice.pattern.search(text, max(begin, done), end):
            yield match.start(), match.end(), sum(match.fuzzy_counts)
            done = match.end()


def _occurrences(text: bytes, notices: list[Notice], short: list[Notice]) -> Iterator[tuple[Notice, int, int, int]]:
    """All notices with begin, end and edits; of short ones, those with edits that are in no longer one."""
    found = [(n, *place) for n in notices for place in find_notice(text, n)]
    yield from found
    for n in short:
        for begin, end, edits in find_notice(text, n):
            if edits and not any(a <= begin and end <= b for _, a, b, _ in found):
                yield n, begin, end, edits


def _scan(notices: list[Notice], short: list[Notice], phrases: dict[bytes, str]):
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").encode().translate(_PLAIN).split()
            plain = b" ".join(words)
            framed = b" %b " % plain
            base = [(framed.count(b" ", 0, at), label) for phrase, label in phrases.items() for at in _places(framed, phrase)]
            found = [
                {
                    "label": n.label,
                    "first_word": plain.count(b" ", 0, begin),
                    "last_word": plain.count(b" ", 0, end),
                    "edits": edits,
                    "similarity": 1 - edits / len(n.text),
                }
                for n, begin, end, edits in _occurrences(plain, notices, short)
            ]
            rows.append((len(words), [{"label": label, "word": at} for at, label in sorted(base)], found))
        return pd.DataFrame(rows, columns=["n_words", "phrases", "notices"])

    return run


def find_licenses(documents: DataFrame, column: str = "licenses") -> DataFrame:
    """Find license phrases and notices in ``text``, whatever stands between the words.

    Adds ``column``, replacing one of that name: a struct of ``n_words``, ``phrases``
    (exact ones: ``label`` and first ``word``, from 0) and ``notices`` (``label``,
    ``first_word``, ``last_word``, ``edits`` and ``similarity`` from 0 to 1). Words are
    letters, digits and characters beyond ASCII. A null text has no words. A phrase with
    edits counts as a notice.
    """
    notices = [prepare(text, label) for text, label in NOTICES.items()]
    short = [prepare(text, label, PHRASE_EDITS) for text, label in PHRASES.items()]
    phrases = {b" %b " % phrase.encode(): label for phrase, label in PHRASES.items()}
    scan = F.pandas_udf(
        _typed(_scan(notices, short, phrases)),
        "n_words long, phrases array<struct<label: string, word: long>>, notices array<struct<"
        "label: string, first_word: long, last_word: long, edits: int, similarity: double>>",
    )
    return documents.withColumn(column, scan("text"))


def _typed(run):
    def typed(texts: pd.Series) -> pd.DataFrame:
        return run(texts)

    return typed
