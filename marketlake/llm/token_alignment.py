"""Align the tokens of two tokenizers and weigh every link by how common it is.

Both tokenizers cut the same bytes. Where both cut at once, a group ends: the smallest
piece of text that either side spells in whole tokens. Inside a group, two tokens are
linked when they share bytes. How often two ids are linked in the whole corpus tells
which ids stand for each other, for example to carry embeddings from one vocabulary to
another.

Counting pairs of ids while remembering who held them is an external count by spilling:

1. Each task encodes documents and collects its links. When it has enough, it sorts them
   by (second id, first id, document), splits them by a radix of the second id and spills
   every part as a zstandard-compressed run.
2. For each radix part, a heap merges the pairs of all runs. Second ids arrive one after
   the other, so a pair's count and the highest count of its second id are known as soon
   as that id is through, and only one id is held at a time.
3. The counts stream back to the runs they came from, which add them up per document.

Only one entry per pair and run is ever merged, however many documents hold the pair.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketlake.llm.tokens import byte_of_letter, merged_tokens

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
PARTS = 256  # radix parts of the second vocabulary
RUN_LINKS = 6_000_000  # links that a task sorts and spills at a time
_BATCH_BYTES = 1 << 20  # text aligned at a time
_MOST_DOCUMENTS = 1 << 20  # documents in one run

#: How byte-level vocabularies split text into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ALIGNED = pa.schema(
    [(name, pa.int64()) for name in ("run", "nth", "doc_id", "n_a", "n_b", "n_groups", "n_links")]
    + [("groups", pa.string()), ("part", pa.int64()), ("pairs", pa.binary()), ("holders", pa.binary())]
)


def _token_path(path: str | None, name: str) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


class ByteTokenizer:
    """A byte-level BPE vocabulary file, with the strings of special tokens as plain text.

    The merges of such a file are numbered in order, so a rank-based encoder gives the
    same ids several times faster; other files are refused. Texts too long for its word
    splitter go through the slower library.
    """

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary, letters = stored["model"]["vocab"], byte_of_letter()
        merged_tokens(stored["model"])
        splitter = stored["pre_tokenizer"] or {}
        plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex") and not splitter.get("add_prefix_space")
        if not plain or stored["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        special = {token["content"] for token in stored["added_tokens"]}
        ranks = {
            bytes(map(letters.__getitem__, token)): number for token, number in vocabulary.items() if token not in special
        }
        self.widths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, number in ranks.items():
            self.widths[number] = len(token)
        self._path = path
        self._fast = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        except ValueError:  # its splitter gives up on a million blanks in a row
            from tokenizers import Tokenizer

            whole = Tokenizer.from_file(self._path)
            whole.encode_special_tokens = True
            return np.array(whole.encode(text, add_special_tokens=False).ids, dtype=np.int64)


class PieceTokenizer:
    """A sentence-piece model and the bytes of its pieces."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = range(self._model.get_piece_size())
        self._bytes = [
            bytes([int(piece[3:-1], 16)]) if self._model.is_byte(k) else piece.replace("▁", " ").encode()
            for k, piece in enumerate(map(self._model.id_to_piece, pieces))
        ]
        self.widths = np.array([len(spelled) for spelled in self._bytes], dtype=np.int64)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)

    def spells(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self._bytes.__getitem__, ids)) == text


class Aligner:
    """Encodes texts both ways and finds groups and links, many texts at a time."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        self.first, self.second = ByteTokenizer(byte_path), PieceTokenizer(piece_path)
        a, b = range(len(self.first.widths)), range(len(self.second.widths))
        self._labels = [f"{k}{end}" for ids, ends in ((a, ",|"), (b, ",;")) for end in ends for k in ids]

    def align(self, texts: list[str | None]) -> tuple[dict[str, object], np.ndarray, np.ndarray, np.ndarray]:
        """Counts and groups of every text, and of every link its text and its two ids.

        A text that the second tokenizer does not spell back byte by byte has no tokens.
        """
        first, second = [], []
        for text, pieces in zip(texts, self.second.encode([text or "" for text in texts])):
            spaced = f" {text}"
            ids = self.first.encode(spaced) if text and self.second.spells(pieces, spaced.encode()) else np.empty(0, np.int64)
            first.append(ids)
            second.append(np.array(pieces if len(ids) else [], dtype=np.int64))
        n_a, n_b = (np.array([len(ids) for ids in side], dtype=np.int64) for side in (first, second))
        a, b = np.concatenate(first), np.concatenate(second)
        if not len(a):
            zeros = np.zeros(len(texts), dtype=np.int64)
            nothing = dict.fromkeys(("n_a", "n_b", "n_groups", "n_links"), zeros)
            return nothing | {"groups": [""] * len(texts)}, a, a, a
        # All texts side by side: they end on both sides at once, as groups do.
        ends_a, ends_b = np.cumsum(self.first.widths[a]), np.cumsum(self.second.widths[b])
        cut_a, cut_b = (np.zeros(ends_a[-1] + 1, dtype=bool) for _ in range(2))
        cut_a[ends_a], cut_b[ends_b] = True, True
        cuts = np.flatnonzero(cut_a | cut_b)
        # Each stretch between neighbouring cuts is the overlap of one token of either side.
        ends_first, ends_second = cut_a[cuts], cut_b[cuts]
        link_a, link_b = (np.cumsum(ends) - ends for ends in (ends_first, ends_second))
        closes = ends_first & ends_second
        group = np.cumsum(closes) - closes
        upto_a, upto_b = np.append(0, np.cumsum(n_a)), np.append(0, np.cumsum(n_b))
        last = np.searchsorted(cuts, np.append(0, ends_a)[upto_a], side="right")  # links before each text
        n_links = np.diff(last)
        groups_before = np.append(0, np.cumsum(closes))[last]
        text_of = np.repeat(np.arange(len(texts)), n_links)

        # Tokens in the order of groups, the first side before the second, as text.
        group_a, group_b = group[ends_first], group[ends_second]
        held_a, held_b = np.bincount(group_a), np.bincount(group_b)
        place_a = np.arange(len(a)) + (np.cumsum(held_b) - held_b)[group_a]
        place_b = np.arange(len(b)) + np.cumsum(held_a)[group_b]
        label = np.empty(len(a) + len(b), dtype=np.int64)
        size_a, size_b = len(self.first.widths), len(self.second.widths)
        label[place_a] = a + size_a * np.append(group_a[1:] != group_a[:-1], True)
        label[place_b] = b + 2 * size_a + size_b * np.append(group_b[1:] != group_b[:-1], True)
        written = list(map(self._labels.__getitem__, label.tolist()))
        bounds = (upto_a + upto_b).tolist()
        groups = ["".join(written[start:end])[:-1] for start, end in zip(bounds, bounds[1:])]
        counts = {"n_a": n_a, "n_b": n_b, "n_groups": np.diff(groups_before), "n_links": n_links, "groups": groups}
        return counts, text_of, a[link_a], b[link_b]


def _shared_aligner(byte_path: str, piece_path: str) -> Aligner:
    """The worker process's aligner, kept on the tokenizer library, whose module outlives a task."""
    import tiktoken

    aligners = vars(tiktoken).setdefault("_shared_aligners", {})
    if (byte_path, piece_path) not in aligners:
        aligners[byte_path, piece_path] = Aligner(byte_path, piece_path)
    return aligners[byte_path, piece_path]


def pack(*columns: np.ndarray) -> bytes:
    """Whole numbers as one compressed block, each column in as few bytes as it needs."""
    narrow = [column.astype(np.min_scalar_type(int(column.max(initial=0)))) for column in columns]
    head = np.array([[column.itemsize, len(column)] for column in narrow], dtype="<i8")
    return zstandard.compress(head.tobytes() + b"".join(column.tobytes() for column in narrow), 1)


def unpack(block: bytes, columns: int) -> list[np.ndarray]:
    """The columns of a block written by ``pack``, as narrow as they were stored."""
    raw, found = zstandard.decompress(block), []
    at = 16 * columns
    for width, length in np.frombuffer(raw, dtype="<i8", count=2 * columns).reshape(-1, 2).tolist():
        found.append(np.frombuffer(raw, dtype=f"<u{width}", count=length, offset=at))
        at += width * length
    return found


def _starts(values: np.ndarray) -> np.ndarray:
    """Where each stretch of equal values starts."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))


class Spill:
    """Collects the links of one run and writes them as sorted blocks, one per radix part.

    A part holds the second ids of one remainder. A link is kept as one number that sorts
    by part, second id, first id and document.
    """

    def __init__(self, size_a: int, size_b: int, parts: int) -> None:
        self._size_a, self._parts, self._stride = size_a, parts, -(-size_b // parts)
        self._links: list[np.ndarray] = []
        self.links = self.documents = 0

    def add(self, texts: int, text_of: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
        pair = (b % self._parts * self._stride + b // self._parts) * self._size_a + a
        self._links.append(pair * _MOST_DOCUMENTS + self.documents + text_of)
        self.links += len(a)
        self.documents += texts

    def blocks(self) -> Iterator[tuple[int, bytes, bytes]]:
        """Part, pairs with their counts, and the documents that hold them."""
        if not self.links:
            return
        links = np.concatenate(self._links)
        self._links.clear()
        links.sort()
        at = _starts(links)
        times, links = np.diff(np.append(at, len(links))), links[at]
        pair, holder = links // _MOST_DOCUMENTS, links % _MOST_DOCUMENTS
        at = _starts(pair)
        counts, pair = np.add.reduceat(times, at), pair[at]
        at = np.append(at, len(holder))
        second, first = pair // self._size_a, pair % self._size_a
        bounds = np.append(_starts(second // self._stride), len(second)).tolist()
        for lo, hi in zip(bounds, bounds[1:]):
            held = slice(at[lo], at[hi])
            pairs = pack(second[lo:hi] % self._stride, first[lo:hi], counts[lo:hi])
            yield int(second[lo] // self._stride), pairs, pack(np.diff(at[lo : hi + 1]), holder[held], times[held])


def align_documents(
    docs: DataFrame,
    byte_tokenizer: str | None = None,
    piece_tokenizer: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    parts: int = PARTS,
    run_links: int = RUN_LINKS,
) -> DataFrame:
    """Encode and align every document, and spill its links; the result is to be saved.

    Rows with a null ``part`` are documents: ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links`` and ``groups``, the ids of both sides like ``a1,a2|b1;a3|b2,b3``. The other
    rows are spilled blocks for ``weigh_links``, which also needs ``run`` and ``nth``. Columns
    may be replaced or dropped in between: ``groups`` takes several times the text's size.

    The first tokenizer sees a blank and the text, the second adds that blank itself. Null
    and empty texts and those that a tokenizer alters have no tokens. Repeated rows and
    null ids are kept as they are.
    """
    byte_path, piece_path = _token_path(byte_tokenizer, BYTE_TOKENIZER), _token_path(piece_tokenizer, PIECE_TOKENIZER)

    def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
        """Ids and texts, about ``_BATCH_BYTES`` at a time."""
        ids, texts, size = [], [], 0
        for batch in batches:
            for number, content in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids.append(number)
                texts.append(content)
                size += len(content or "") + 100
                if size >= _BATCH_BYTES:
                    yield ids, texts
                    ids, texts, size = [], [], 0
        if ids:
            yield ids, texts

    def rows(count: int, **columns: object) -> pa.RecordBatch:
        """A batch with these columns, the others null."""
        arrays = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(count, f.type) for f in ALIGNED]
        return pa.RecordBatch.from_arrays(arrays, schema=ALIGNED)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _shared_aligner(byte_path, piece_path)
        sizes = len(aligner.first.widths), len(aligner.second.widths)
        run, spill = TaskContext.get().partitionId() << 32, Spill(*sizes, parts)

        def spilled() -> Iterator[pa.RecordBatch]:
            for blocks in batched(spill.blocks(), 64):
                part, pairs, holders = zip(*blocks)
                yield rows(len(blocks), run=[run] * len(blocks), part=part, pairs=pairs, holders=holders)

        for ids, texts in portions(batches):
            if spill.links >= run_links or spill.documents + len(texts) > _MOST_DOCUMENTS:
                yield from spilled()
                run, spill = run + 1, Spill(*sizes, parts)
            counts, *links = aligner.align(texts)
            yield rows(len(ids), run=[run] * len(ids), nth=spill.documents + np.arange(len(ids)), doc_id=ids, **counts)
            spill.add(len(ids), *links)
        yield from spilled()

    chosen = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(encode, from_arrow_schema(ALIGNED))


def _merge(runs: pd.DataFrame) -> pd.DataFrame:
    """Count the pairs of one radix part over all runs, and answer each run in its own order.

    An answer is twice the pair's count, plus one where no pair of its second id has more.
    """

    def stream(number: int, block: bytes) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        second, first, counts = unpack(block, 3)
        bounds = np.append(_starts(second), len(second)).tolist()
        for lo, hi in zip(bounds, bounds[1:]):
            yield int(second[lo]), number, first[lo:hi], counts[lo:hi]

    answers: list[list[np.ndarray]] = [[] for _ in range(len(runs))]
    merged = heapq.merge(*map(stream, range(len(runs)), runs["pairs"]), key=itemgetter(0))
    for _, held in groupby(merged, key=itemgetter(0)):
        _, numbers, firsts, counts = zip(*held)
        ids, at = np.unique(np.concatenate(firsts), return_inverse=True)
        totals = np.zeros(len(ids), dtype=np.int64)
        np.add.at(totals, at, np.concatenate(counts).astype(np.int64))
        answer = (2 * totals + (totals == totals.max()))[at]
        for number, part in zip(numbers, np.split(answer, np.cumsum([len(first) for first in firsts])[:-1])):
            answers[number].append(part)
    return pd.DataFrame({"run": runs["run"], "part": runs["part"], "answers": [pack(np.concatenate(a)) for a in answers]})


def _add_up(blocks: pd.DataFrame, merged: pd.DataFrame) -> pd.DataFrame:
    """Add up the counts of one run's links per document."""
    answers = dict(zip(merged["part"], merged["answers"]))
    sums, best = np.zeros((2, 0), dtype=np.int64)
    for part, block in zip(blocks["part"], blocks["holders"]):
        holders, holder, times = unpack(block, 3)
        answer = np.repeat(unpack(answers[part], 1)[0].astype(np.int64), holders)
        missing = int(holder.max()) + 1 - len(sums)
        if missing > 0:
            sums, best = (np.append(column, np.zeros(missing, dtype=np.int64)) for column in (sums, best))
        np.add.at(sums, holder, (answer >> 1) * times)
        np.add.at(best, holder, (answer & 1) * times)
    held = np.flatnonzero(sums)
    return pd.DataFrame({"run": blocks["run"].iloc[0], "nth": held, "n_best": best[held], "count_sum": sums[held]})


def weigh_links(aligned: DataFrame) -> DataFrame:
    """The documents of a saved ``align_documents``, with the weights of their links.

    A link weighs as much as links with its two ids occur in all documents. ``count_sum``
    adds these weights up, and ``n_best`` counts the links than which none with the same
    second id weighs more, ties included. Both are 0 for documents without tokens.
    """
    blocks = aligned.where("part is not null")
    merged = (
        blocks.select("run", "part", "pairs").groupBy("part").applyInPandas(_merge, "run bigint, part bigint, answers binary")
    )
    weights = (
        blocks.select("run", "part", "holders")
        .groupBy("run")
        .cogroup(merged.groupBy("run"))
        .applyInPandas(_add_up, "run bigint, nth bigint, n_best bigint, count_sum bigint")
    )
    documents = aligned.where("part is null").drop("part", "pairs", "holders")
    joined = documents.join(weights, ["run", "nth"], "left").drop("run", "nth")
    return joined.withColumns({name: F.coalesce(name, F.lit(0)) for name in ("n_best", "count_sum")})
