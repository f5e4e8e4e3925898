"""Pack documents into training sequences, as few as possible.

Only the histogram of lengths matters for how documents share sequences, and it has at
most ``capacity`` entries for a corpus of any size. The plan is made on it:

1. A linear program over configurations (sets of lengths that fit one sequence) asks for
   the fewest sequences that cover the histogram. It is solved by multiplicative weights:
   lengths that are still badly covered gain weight, and a knapsack dynamic program
   prices the best configuration for the current weights.
2. The fractional solution is rounded down to whole sequences of long documents. What
   remains is packed best-fit, longest first, into the room they leave and new sequences.

Spark then numbers the documents of every length and gives each its place in the plan.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import saved
from marketlake.llm.tokens import shared_encoder, tokenizer_path

CAPACITY = 4096
ID_BYTES = 4

SIZES = 256  # distinct document sizes in the linear program
STEP = 0.25  # how fast covered sizes lose their price

#: Free room, the number of sequences that look alike, and their (length, copies).
Group = tuple[int, int, tuple[tuple[int, int], ...]]


def _price(lengths: np.ndarray, values: np.ndarray, counts: np.ndarray, capacity: int) -> dict[int, int]:
    """The most valuable set of lengths that fits one sequence (index to copies).

    Knapsack by dynamic programming over the room used; each length may be used as often
    as the histogram has it, by splitting its copies into powers of two.
    """
    best = np.zeros(capacity + 1)
    choices = []
    for k in np.argsort(-values / lengths, kind="stable"):
        left, copies = int(min(counts[k], capacity // lengths[k])), 1
        while left > 0:
            copies = min(copies, left)
            size = copies * int(lengths[k])
            taken = best[:-size] + copies * values[k] if size else best
            better = taken > best[size:] + 1e-15
            choices.append((int(k), copies, size, better))
            best[size:] = np.where(better, taken, best[size:])
            left -= copies
            copies *= 2
    room, found = capacity, Counter()
    for k, copies, size, better in reversed(choices):
        if room >= size and better[room - size]:
            found[k] += copies
            room -= size
    return dict(found)


def _fractional(sizes: np.ndarray, counts: np.ndarray, capacity: int, rounds: int) -> list[tuple[dict[int, int], float]]:
    """Near-optimal configurations (size index to copies), each with its number of sequences."""
    prices = sizes / capacity  # what a document costs in a perfect packing
    covered = np.zeros(len(sizes))
    used: Counter = Counter()
    for _ in range(rounds):
        pattern = _price(sizes, prices, counts, capacity)
        keys = np.fromiter(pattern, dtype=np.int64)
        copies = np.fromiter(pattern.values(), dtype=np.int64)
        step = float(np.min(counts[keys] / copies))
        used[tuple(sorted(pattern.items()))] += step
        covered[keys] += copies * step / counts[keys]
        prices[keys] *= np.exp(-STEP * copies * step / counts[keys])
        prices /= prices.max()
    # A solution covers every size at least once; sizes no round has reached do not count.
    least = covered[covered > 0].min()
    return [(dict(pattern), amount / least) for pattern, amount in used.items()]


def _realise(pattern: dict[int, int], sequences: int, members: list[list[list[int]]], capacity: int) -> list[Group]:
    """Fill ``sequences`` copies of a configuration with actual lengths, longest first.

    ``members`` holds [length, count left] per size; stretches of equal sequences stay one group.
    """
    groups = []
    while sequences:
        even = min(members[k][0][1] // copies for k, copies in pattern.items())
        alike = min(sequences, even) or 1
        contents: Counter = Counter()
        for k, copies in pattern.items():
            left = copies * alike
            while left:
                head = members[k][0]
                taken = min(left, head[1])
                contents[head[0]] += taken // alike
                head[1] -= taken
                left -= taken
                if not head[1]:
                    members[k].pop(0)
        room = capacity - sum(length * n for length, n in contents.items())
        groups.append((room, alike, tuple(contents.items())))
        sequences -= alike
    return groups


def _best_fit(histogram: dict[int, int], capacity: int, groups: list[Group]) -> list[Group]:
    """Best-fit, longest first, into the room of ``groups`` and into new sequences."""
    groups = sorted(groups)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left > 0:
            at = bisect.bisect_left(groups, (length,))
            room, sequences, contents = groups.pop(at) if at < len(groups) else (capacity, left, ())
            fit = room // length
            full = min(sequences, left // fit)
            if full:
                bisect.insort(groups, (room - fit * length, full, (*contents, (length, fit))))
                left -= full * fit
            rest = sequences - full
            if rest and 0 < left < fit:
                bisect.insort(groups, (room - left * length, 1, (*contents, (length, left))))
                left, rest = 0, rest - 1
            if rest and contents:
                bisect.insort(groups, (room, rest, contents))
    return groups


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY, rounds: int = 300) -> list[Group]:
    """Groups of sequences that hold exactly the documents of ``histogram`` (length to count).

    The program is solved for all lengths, in at most ``SIZES`` sizes: neighbouring lengths
    count as the longest among them. Rounded down, its configurations decide which
    documents over a quarter of a sequence go together. They leave room for the short
    documents they were made with, and since real lengths fall short of their size, those
    fill it best when fitted one by one. ``rounds`` bounds the pricing steps, which limits
    how close the program gets to its optimum, never which documents are packed.
    """
    if not histogram:
        return []
    lengths = sorted(histogram, reverse=True)
    members = [[[int(n), histogram[n]] for n in part] for part in np.array_split(lengths, min(SIZES, len(lengths)))]
    sizes = np.array([size[0][0] for size in members], dtype=np.int64)
    counts = np.array([sum(count for _, count in size) for size in members], dtype=np.int64)
    remaining, groups = counts.copy(), []
    fractional = _fractional(sizes, counts, capacity, rounds)
    for pattern, amount in sorted(fractional, key=lambda p: -sum(int(sizes[k]) * n for k, n in p[0].items())):
        long = {k: n for k, n in pattern.items() if sizes[k] > capacity // 4}
        if not long:
            continue
        whole = int(min([amount + 1e-6, *(remaining[k] // n for k, n in long.items())]))
        groups += _realise(long, whole, members, capacity)
        for k, n in long.items():
            remaining[k] -= whole * n
    return _best_fit({length: count for size in members for length, count in size}, capacity, groups)


def _runs(plan: list[Group]) -> np.ndarray:
    """Where the pieces of each length go: length, first piece, copies, first sequence, offset."""
    runs, taken, sequence = [], Counter(), 0
    for _, sequences, contents in plan:
        offset = 0
        for length, copies in contents:
            runs.append((length, taken[length], copies, sequence, offset))
            taken[length] += copies * sequences
            offset += length * copies
        sequence += sequences
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5).T


def _find_places(runs: np.ndarray, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the pieces with these lengths and numbers among their length."""
    lengths, first, copies, sequence, offset = runs
    stride = max(number.max(initial=0), first.max(initial=0)) + 1
    run = np.searchsorted(lengths * stride + first, length * stride + number, side="right") - 1
    nth = number - first[run]
    return sequence[run] + nth // copies[run], offset[run] + nth % copies[run] * length


def token_pieces(docs: DataFrame, tokenizer: str | None, capacity: int, doc_id: str, text: str) -> DataFrame:
    """Documents as pieces of at most ``capacity`` ids, numbered by length inside each task."""
    location = tokenizer_path(tokenizer)

    columns = "doc_id bigint, piece int, start bigint, length bigint, ids binary, task int, nth bigint"
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    names = [column.split()[0] for column in columns.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, task = shared_encoder(location), Counter(), TaskContext.get().partitionId()
        # In small parts, so that neither the texts nor the ids of a whole batch pile up.
        for batch in (whole.slice(k, 500) for whole in batches for k in range(0, whole.num_rows, 500)):
            rows = []
            for number, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                for piece, at in enumerate(range(0, len(ids), capacity * ID_BYTES)):
                    part = ids[at : at + capacity * ID_BYTES]
                    length = len(part) // ID_BYTES
                    rows.append((number, piece, at // ID_BYTES, length, part, task, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(cut, columns)


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return every piece with its ids, its ``sequence_id`` and its ``offset`` in there.

    A document is its token ids and an end id; a null text is an empty one. Documents
    longer than ``capacity`` are cut into full pieces and a rest; no other is cut. A
    sequence holds its pieces side by side from offset 0. Repeated rows and equal or null
    ids are packed as separate documents. ``ids`` are packed little-endian 32-bit ids.
    """
    pieces = saved(token_pieces(docs, tokenizer, capacity, doc_id, text), "pieces")
    counts = saved(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    histogram = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = docs.sparkSession.sparkContext.broadcast(_runs(plan_sequences(histogram, capacity)))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = _find_places(places.value, length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    return (
        pieces.join(saved(earlier, "piece-numbers"), ["task", "length"])
        .withColumn("place", place("length", F.col("earlier") + F.col("nth")))
        .select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")
    )
