"""Find stretches of text that repeat themselves word by word, and collapse them.

A run is a longest stretch in which words ``period`` apart are equal, at least three
periods and 24 words long. Such loops come from broken templates, stuck crawlers and
degenerate machine text.

The runs of a text follow from its suffixes. Sorted, neighbouring suffixes share a
prefix, and uniting neighbours in order of falling prefix length (Kruskal's way of
growing a spanning tree) always leaves classes of positions that share at least the
present length. When two classes unite, positions that become neighbours in the text
order of their class repeat each other over exactly that length; if they are no further
apart than that, the text between them repeats too, and they seed a run. A run of at
least three periods is seeded once from its first word, with its smallest period, since
no position in between can belong to the same class.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
MIN_WORDS = 24
MIN_PERIODS = 3
#: Every run repeats a stretch of so many words: its length less one period.
SHARED_WORDS = MIN_WORDS - MIN_WORDS // MIN_PERIODS

Run = tuple[int, int, int]  # first word, words, period
_RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
_FOUND = StructType([StructField("runs", ArrayType(_RUN)), StructField("collapsed", StringType())])


def _repeats_a_stretch(codes: np.ndarray) -> bool:
    """Whether any ``SHARED_WORDS`` words in a row might occur twice; False is certain."""
    if len(codes) < MIN_WORDS:
        return False
    sums = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    sums ^= sums >> np.uint64(29)
    width = 1
    while width < SHARED_WORDS:  # sums of 2, 4, 8 and 16 words
        sums = sums[:-width] * np.uint64(0xBF58476D1CE4E5B9) + sums[width:]
        sums ^= sums >> np.uint64(31)
        width *= 2
    sums.sort()
    return bool((sums[1:] == sums[:-1]).any())


def _suffix_neighbours(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their suffixes, and the words each shares with the next.

    Ranks of 1, 2, 4, ... words come from pairs of ranks of half as many. A rank of 0
    stands for the end of the text.
    """
    n = len(codes)
    ranks = [np.append(codes.astype(np.int32) + 1, np.int32(0))]
    width = 1
    while ranks[-1].max() < n:
        last = ranks[-1].astype(np.int64)
        later = np.zeros(n, dtype=np.int64)
        later[: max(0, n - width)] = last[width:n]
        _, rank = np.unique(last[:n] * (n + 1) + later, return_inverse=True)
        ranks.append(np.append(rank.astype(np.int32) + 1, np.int32(0)))
        width *= 2
    order = np.empty(n, dtype=np.int64)
    order[ranks[-1][:n] - 1] = np.arange(n)
    left, right, shared = order[:-1], order[1:], np.zeros(n - 1, dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        rank = ranks[level]
        same = rank[left + shared] == rank[right + shared]
        shared[same] += 1 << level
    return order, shared


def find_runs(codes: np.ndarray) -> list[Run]:
    """All runs of a sequence of word numbers (0 to n - 1), by start and then period."""
    if not _repeats_a_stretch(codes):
        return []
    order, shared = _suffix_neighbours(codes)
    # Shorter shared stretches cannot seed a run, so their classes are never needed.
    edges = np.flatnonzero(shared >= SHARED_WORDS)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    classes: dict[int, list[int]] = {}
    words, runs = codes.tolist(), []
    for a, b, length in zip(order[edges].tolist(), order[edges + 1].tolist(), shared[edges].tolist()):
        large, small = classes.get(a) or [a], classes.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        fresh = []
        for k, position in enumerate(small):
            at = bisect_left(large, position)
            if at and (not k or large[at - 1] > small[k - 1]):
                fresh.append((large[at - 1], position))
            if at < len(large) and (k + 1 == len(small) or large[at] < small[k + 1]):
                fresh.append((position, large[at]))
        for first, second in fresh:
            period = second - first
            if period * (MIN_PERIODS - 1) <= length and period + length >= MIN_WORDS:
                if not first or words[first - 1] != words[second - 1]:
                    runs.append((first, period + length, period))
        if len(large) == 1:
            classes[large[0]] = large
        for position in small:
            insort(large, position)
            classes[position] = large
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[str], runs: list[Run]) -> str:
    """The words joined by blanks, with only the first period of every run left."""
    if not runs:
        return " ".join(words)
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return " ".join([words[k] for k in np.flatnonzero(kept).tolist()])


@F.pandas_udf(_FOUND)
def _loops(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        rows = []
        for text in batch:
            words = WORDS.findall(text or "")
            numbers = {word: number for number, word in enumerate(dict.fromkeys(words))}
            runs = find_runs(np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words)))
            rows.append(([dict(zip(_RUN.names, run)) for run in runs], collapse(words, runs)))
        yield pd.DataFrame(rows, columns=["runs", "collapsed"])


def find_periodic_text(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (``doc_id``, ``runs``, ``collapsed``), one row per row of ``docs``.

    ``runs`` lists start, length and period in words, by start and then period; runs may
    overlap. ``collapsed`` is the text with its words joined by single blanks, without
    those that any run contains after its first period. A null text is an empty one, and
    both have no runs and an empty ``collapsed``. Repeated rows and null ids are kept as
    they are; other columns are left out, so none can clash.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), _loops(F.col(text)).alias("loops"))
    return found.select("doc_id", "loops.runs", "loops.collapsed")
