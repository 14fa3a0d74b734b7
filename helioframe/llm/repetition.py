"""Repeated passages inside a text, by suffix array.

All suffixes of a text's words are sorted; neighbours in that order share the longest prefixes, and
these common prefixes are the text's maximal repeated passages. The spans they cover are united. Memory
grows with the length of a text only, however much of it repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column

from .tasks import record, text_function

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
SPACE = re.compile(rb"[ \t\n\v\f\r]")
WINDOW_WORDS = 3

RESULT = record(n_words="long", word_chars="long", n_symbols="long", n_dup_lines="long",
                n_repeat_words="long", repeated_fraction="double", longest_repeat="long")


def suffix_order(keys: np.ndarray) -> np.ndarray:
    """Suffix array of ``keys``, by doubling the length of the prefixes that are sorted.

    Only suffixes that still tie are sorted again, by the rank of what follows their known prefix.
    """
    n = len(keys)
    order = np.argsort(keys, kind="stable").astype(np.int32)
    new = np.ones(n, bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    rank = np.full(n + 1, -1, np.int32)  # with one more entry for the end
    known = 1
    while True:
        first = np.maximum.accumulate(np.where(new, np.arange(n, dtype=np.int32), 0))
        rank[order] = first
        tied = np.flatnonzero(~new | np.append(~new[1:], False))
        if not tied.size:
            return order
        suffixes, group = order[tied], first[tied]
        del first
        after = rank[np.minimum(suffixes + known, n)]
        by = np.lexsort((after, group))
        order[tied] = suffixes[by]
        after = after[by]
        new[tied[1:]] |= (after[1:] != after[:-1]) | (group[1:] != group[:-1])
        known *= 2


def _equal_run(keys: np.ndarray, a: int, b: int) -> int:
    """Number of equal keys from places ``a`` and ``b`` on."""
    length, step = 0, 256
    while True:
        left, right = keys[a + length:a + length + step], keys[b + length:b + length + step]
        n = min(len(left), len(right))
        apart = np.flatnonzero(left[:n] != right[:n])
        if apart.size:
            return length + int(apart[0])
        length += n
        if n < step:
            return length
        step *= 2


def common_prefixes(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, how many keys it shares with the one before it in ``order``.

    Where the keys before both suffixes are equal, this is one less than for the suffix one place
    earlier. Only the others are compared, which takes few steps in all, whatever repeats.
    """
    n = len(keys)
    before = np.full(n, -1, np.int32)
    before[order[1:]] = order[:-1]
    places = np.arange(n, dtype=np.int32)
    inherits = (places > 0) & (before > 0)
    inherits[inherits] = keys[places[inherits] - 1] == keys[before[inherits] - 1]
    lengths = np.zeros(n, np.int32)
    a = places[~inherits & (before >= 0)]
    b = before[a]
    for length in range(64):
        same = np.maximum(a, b) + length < n
        same[same] = keys[a[same] + length] == keys[b[same] + length]
        a, b = a[same], b[same]
        if not a.size:
            break
        lengths[a] = length + 1
    for i, j in zip(a.tolist(), b.tolist()):
        lengths[i] = 64 + _equal_run(keys, i + 64, j + 64)
    source = np.maximum.accumulate(np.where(inherits, 0, places))
    return lengths[source] - (places - source)


def repeat_lengths(keys: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run from there that occurs elsewhere too."""
    order = suffix_order(keys)
    shared = common_prefixes(keys, order)
    longest = shared.copy()
    longest[order[:-1]] = np.maximum(longest[order[:-1]], shared[order[1:]])
    return longest


def _covered(longest: np.ndarray, at_least: int) -> np.ndarray:
    """Which positions lie in a repeated run of ``at_least`` keys or more."""
    starts = np.flatnonzero(longest >= at_least)
    edges = np.zeros(len(longest) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + longest[starts], -1)
    return np.cumsum(edges[:-1]) > 0


def _words(raw: bytes, piece: int = 1_000_000) -> Iterator[list[bytes]]:
    """The words of a text, a piece at a time."""
    at = 0
    while at < len(raw):
        end = SPACE.search(raw, at + piece)
        end = end.start() if end else len(raw)
        yield raw[at:end].split()
        at = end


def describe(texts: list[str], passage_words: int) -> list[tuple]:
    """One row of ``RESULT`` for each text. Texts are sorted together, under keys of their own."""
    keys, sizes, rows, base = [], [], [], 0
    for text in texts:
        ids: dict[bytes, int] = {}
        n = 0
        for words in _words(text.encode("utf-8")):
            keys.append(np.fromiter((base + ids.setdefault(w, len(ids)) for w in words), np.int32, len(words)))
            sizes.append(np.fromiter(map(len, words), np.int32, len(words)))
            n += len(words)
        base += len(ids)
        lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
        rows.append([n, len(text) - sum(map(text.count, WHITE_SPACE)),
                     sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines))])
    if not keys:
        keys = sizes = [np.zeros(0, np.int32)]
    joined = np.concatenate(keys)
    longest = repeat_lengths(joined) if joined.size else joined
    window, passage = _covered(longest, WINDOW_WORDS), _covered(longest, passage_words)
    word_bytes, end = np.concatenate(sizes), 0
    for row in rows:
        start, end = end, end + row[0]
        total = word_bytes[start:end].sum(dtype=np.int64)
        inside = word_bytes[start:end][passage[start:end]].sum(dtype=np.int64)
        row += [int(window[start:end].sum()), float(inside / total) if total else 0.0,
                int(longest[start:end].max(initial=0))]
    return rows


def repetition(text: Column, passage_words: int = 10) -> Column:
    """Counts and repeats of a text column, as a struct of ``RESULT``.

    ``n_words``, ``word_chars``: words (split at ASCII white space) and their characters;
    ``n_symbols``: characters of ``SYMBOLS``; ``n_dup_lines``: lines equal to an earlier one, blank
    ones aside; ``n_repeat_words``: words in three-word runs found more than once;
    ``repeated_fraction``: part of the words' bytes inside repeats of ``passage_words`` or more;
    ``longest_repeat``: words of the longest repeat. All are zero for null and empty texts.
    """
    def start():
        return lambda texts: describe(texts, passage_words)
    return text_function(start, RESULT, slice_chars=400_000)(text)


def verdict(found: Column, least_words: int = 50, most_repeated: float = 0.5,
            most_covered: float = 0.4, longest: int = 200) -> tuple[Column, Column]:
    """``(failed, kept)`` for a struct from ``repetition``.

    A text fails if it has fewer than ``least_words`` words or more than the part ``most_repeated``
    of them in repeated three-word runs. It is kept if it doesn't fail, repeated passages cover at
    most the part ``most_covered`` of it and none has more than ``longest`` words.
    """
    words = found["n_words"]
    failed = (words < least_words) | (found["n_repeat_words"] > most_repeated * words)
    return failed, ~failed & (found["repeated_fraction"] <= most_covered) & (
        found["longest_repeat"] <= longest)
