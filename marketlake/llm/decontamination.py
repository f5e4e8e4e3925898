"""Find benchmark items that leaked into documents.

An item is short and a document may be long, so their similarity says nothing: what
counts is how much of the item's five-word shingles the document contains. The search is
partitioned by the size of the items. Every item is represented by a MinHash sketch, the
smallest hashes of its shingles, and each size class has the sketch length that makes the
search complete: a document that contains the required share of an item must contain at
least one shingle of its sketch. Candidates are then verified by exact containment over
all shingles of the item.

Documents are read once. A bit map of fixed size, over the hashes of all sketches and of
all items, tells which of a document's shingles are worth sending to the exact join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import saved

SHINGLE_WORDS = 5
CONTAINED = 0.8
MAP_BITS = 22  # each bit map has 2 ** 22 bits: half a megabyte
WORDS = re.compile(r"\w+")
_MOST_CACHED = 500_000
_BLOCK = 1 << 18


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > _MOST_CACHED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_hashes(words: list[str], known: dict[str, int]) -> np.ndarray:
    """One 64-bit hash per five-word shingle, from the hashes of its words."""
    hashes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    mixed = np.zeros(n, dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        mixed = (mixed ^ hashes[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def item_shingles(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct shingles of every distinct item text: (``item``, ``size``, ``shingle``, ``hash``, ``sketched``).

    ``item`` is a digest of the item's words. ``sketched`` marks its sketch: the smallest
    hashes, as many as the largest item of its size class (a power of two) may miss, plus one.
    """

    @F.pandas_udf("item string, shingles array<struct<shingle:string,hash:bigint,sketched:boolean>>")
    def cut(texts: pd.Series) -> pd.DataFrame:
        known, rows = _WordHashes(), []
        for value in texts:
            words = WORDS.findall((value or "").lower())
            hashes = shingle_hashes(words, known).view(np.int64).tolist()
            found = {" ".join(words[k : k + SHINGLE_WORDS]): h for k, h in enumerate(hashes)}
            largest = 1 << max(0, len(found) - 1).bit_length()
            sketch = int((1 - CONTAINED) * largest + 1e-9) + 1
            ordered = sorted(found.items(), key=lambda pair: (pair[1], pair[0]))
            rows.append(
                (
                    xxhash.xxh128_hexdigest(" ".join(words)),
                    [{"shingle": s, "hash": h, "sketched": k < sketch} for k, (s, h) in enumerate(ordered)],
                )
            )
        return pd.DataFrame(rows, columns=["item", "shingles"])

    cut_items = items.select(F.col(item_id).alias("item_id"), cut(F.col(text)).alias("cut"))
    return cut_items.select(
        "item_id", "cut.item", F.size("cut.shingles").alias("size"), F.inline("cut.shingles").alias("shingle", "hash", "sketched")
    )


def _bit_map(hashes: Column, shingles: DataFrame) -> np.ndarray:
    """Which of 2 ** MAP_BITS hash values occur: at most that many rows, whatever the number of items."""
    slots = shingles.select(hashes.bitwiseAND(F.lit((1 << MAP_BITS) - 1)).cast("int").alias("slot")).distinct()
    bits = np.zeros(1 << MAP_BITS, dtype=bool)
    bits[slots.toPandas()["slot"].to_numpy(dtype=np.int64)] = True
    return np.packbits(bits)


def find_leaks(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Return (``doc_id``, ``item_id``, ``containment``) for documents that contain an item.

    Contained means at least ``CONTAINED`` of the item's distinct five-word shingles, with
    case and punctuation ignored. Items of fewer than five words have no shingle and match
    nothing, nor do null or empty texts. Items with equal words are searched for once and
    reported under each id. Rows that share a ``doc_id`` count as one document.
    """
    cut = saved(item_shingles(items, item_id, item_text), "items")
    shingles = cut.drop("item_id").distinct()
    maps = docs.sparkSession.sparkContext.broadcast(
        (_bit_map(F.col("hash"), cut.where("sketched")), _bit_map(F.col("hash"), cut))
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sketched, wanted = (np.unpackbits(bits).view(bool) for bits in maps.value)
        known, low = _WordHashes(), np.uint64((1 << MAP_BITS) - 1)
        for batch in batches:
            ids, found = [], []
            for number, value in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                words = WORDS.findall((value or "").lower())
                slots = (shingle_hashes(words, known) & low).astype(np.int64)
                if not sketched[slots].any():
                    continue
                mine = {" ".join(words[k : k + SHINGLE_WORDS]) for k in np.flatnonzero(wanted[slots])}
                ids.extend([number] * len(mine))
                found.extend(mine)
            yield pd.DataFrame({"doc_id": pd.array(ids, dtype="Int64"), "shingle": pd.array(found, dtype="str")})

    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    hits = saved(plain.mapInPandas(search, "doc_id bigint, shingle string"), "shingle-hits").distinct()
    contained = (
        hits.join(shingles, "shingle")
        .groupBy("doc_id", "item")
        .agg(F.count(F.lit(1)).alias("shared"), F.max("size").alias("size"), F.max("sketched").alias("candidate"))
        .where(F.col("candidate") & (F.col("shared") >= CONTAINED * F.col("size") - 1e-9))
    )
    names = cut.select("item_id", "item").distinct()
    return contained.join(names, "item").select("doc_id", "item_id", (F.col("shared") / F.col("size")).alias("containment"))


def drop_leaked(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``docs`` without the documents that contain an item; rows without an id stay."""
    leaked = find_leaks(docs.where(F.col(doc_id).isNotNull()), items, doc_id, text)
    return docs.join(saved(leaked.select(F.col("doc_id").alias(doc_id)).distinct(), "leaked"), doc_id, "left_anti")
