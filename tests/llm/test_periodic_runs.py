import random

import numpy as np

from marketlake.llm.periodic_runs import find_periodic_text, find_runs


def _runs_by_definition(words):
    """Every stretch of at least 24 words and three of its smallest periods that cannot be extended."""
    runs = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(24, 3 * period):
                part = words[start : start + length]
                if all(part[q:] != part[:-q] for q in range(1, period)):
                    runs.append((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _numbers(words):
    seen = {word: number for number, word in enumerate(dict.fromkeys(words))}
    return np.array([seen[word] for word in words], dtype=np.int64)


def test_runs_equal_the_definition():
    draw, found = random.Random(1), 0
    for _ in range(1500):
        words = []
        while len(words) < draw.randint(0, 150):
            unit = [draw.randrange(draw.choice([1, 2, 3, 20])) for _ in range(draw.randint(1, 14))]
            words += (unit * draw.randint(1, 9))[: draw.randint(1, 9 * len(unit))]
        runs = find_runs(_numbers(words))
        assert runs == _runs_by_definition(words)
        found += len(runs)
    assert found > 1000


def test_long_texts_of_one_loop():
    for period in (1, 7, 30_000):
        assert find_runs(np.arange(100_000) % period) == [(0, 100_000, period)]


def test_texts_keep_one_period_of_every_run(spark):
    rows = [
        (1, "start " + "a b  c\n" * 10 + "end"),
        (2, "a b c " * 7),
        (3, None),
        (3, " \t"),
        (None, "x " * 24),
        (None, "x " * 23),
        (4, "  \x85 " * 12),
    ]
    docs = spark.createDataFrame([(*row, "mine") for row in rows], "doc_id long, text string, runs string")
    found = [(row.doc_id, [tuple(run) for run in row.runs], row.collapsed) for row in find_periodic_text(docs).collect()]
    assert found == [
        (1, [(1, 30, 3)], "start a b c end"),
        (2, [], " ".join("abc" * 7)),
        (3, [], ""),
        (3, [], ""),
        (None, [(0, 24, 1)], "x"),
        (None, [], " ".join("x" * 23)),
        (4, [(0, 24, 2)], "  \x85"),
    ]
    assert find_periodic_text(docs.limit(0)).count() == 0
