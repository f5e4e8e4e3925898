"""Token files for training: documents as token ids in compressed byte planes.

A token file is a Parquet folder of chunks in document order. A chunk holds whole
documents. Its ids are cut into blocks of a fixed size, each block is transposed into
byte planes (the lowest bytes of all ids, then the next ones, and so on) and every plane
is compressed with Zstandard: the high bytes of small ids are nearly constant and take
almost no room. Beside its planes a chunk stores its index: the ids and lengths of its
documents, and the compressed size of every plane, so that a reader can go straight to
the block it needs. Spark's writer commits the files, so a retried task leaves no trace.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import saved
from marketlake.llm.tokens import shared_encoder, tokenizer_path

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20  # a chunk is closed once it has this many ids
PLANES = 4
CHUNKS = "file int, chunk int, doc_ids array<bigint>, lengths array<bigint>, plane_sizes array<int>, planes binary"


def pack_planes(ids: bytes) -> tuple[bytes, list[int]]:
    """Compressed byte planes of packed 32-bit ids, block by block, and their sizes."""
    compress = zstandard.ZstdCompressor(level=3).compress
    values = np.frombuffer(ids, dtype=np.uint8).reshape(-1, PLANES)
    planes = [
        compress(np.ascontiguousarray(values[start : start + BLOCK_IDS, plane]).tobytes())
        for start in range(0, len(values), BLOCK_IDS)
        for plane in range(PLANES)
    ]
    return b"".join(planes), [len(plane) for plane in planes]


def unpack_planes(planes: bytes, sizes: list[int]) -> bytes:
    """The packed ids that ``pack_planes`` was given."""
    decompress = zstandard.ZstdDecompressor().decompress
    ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
    parts = [decompress(planes[end - size : end]) for end, size in zip(ends, sizes)]
    blocks = [
        np.stack([np.frombuffer(plane, dtype=np.uint8) for plane in parts[k : k + PLANES]], axis=1).tobytes()
        for k in range(0, len(parts), PLANES)
    ]
    return b"".join(blocks)


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str | None = None, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode ``docs`` in ascending ``doc_id`` order and write them to a new folder.

    Documents with a null id come first. Rows that share an id stay separate documents;
    their order follows their text. A null text is an empty one, which is its end id.
    """
    location = tokenizer_path(tokenizer)

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, chunk = shared_encoder(location), 0
        doc_ids, parts, file = [], [], 0

        def close() -> pd.DataFrame:
            planes, sizes = pack_planes(b"".join(parts))
            row = (file, chunk, doc_ids, [len(part) // PLANES for part in parts], sizes, planes)
            return pd.DataFrame([row], columns=["file", "chunk", "doc_ids", "lengths", "plane_sizes", "planes"])

        held = 0
        for batch in batches:
            for file, number, known, ids in zip(
                batch["file"], batch["doc_id"], batch["known"], encoder.encode(batch["text"])
            ):
                doc_ids.append(int(number) if known else None)
                parts.append(ids)
                held += len(ids) // PLANES
                if held >= CHUNK_IDS:
                    yield close()
                    doc_ids, parts, held, chunk = [], [], 0, chunk + 1
        if parts:
            yield close()

    ordered = (
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select(
            F.spark_partition_id().alias("file"),
            F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
            F.col("doc_id").isNotNull().alias("known"),
            "text",
        )
    )
    ordered.mapInPandas(chunks, CHUNKS).write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return (``doc_id``, ``start``, ``n_tokens``, ``ids``) from a folder of token files.

    ``ids`` are packed little-endian 32-bit ids, and ``start`` counts the ids of all
    documents before this one. Only the small index is ordered; chunks are decoded where
    they lie.
    """

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk in batch.itertuples(index=False):
                ids = unpack_planes(chunk.planes, chunk.plane_sizes)
                ends = np.cumsum(np.asarray(chunk.lengths, dtype=np.int64))
                starts = ends - np.asarray(chunk.lengths, dtype=np.int64)
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None if pd.isna(d) else int(d) for d in chunk.doc_ids], dtype="Int64"),
                        "start": starts + chunk.first,
                        "n_tokens": ends - starts,
                        "ids": [ids[PLANES * a : PLANES * b] for a, b in zip(starts, ends)],
                    }
                )

    chunks = spark.read.schema(CHUNKS).parquet(path)
    sizes = chunks.select(
        "file", "chunk", F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n).alias("n_ids")
    )
    # Files are few; the chunks inside each are summed apart from one another.
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    files = sizes.groupBy("file").agg(F.sum("n_ids").alias("n_ids"))
    files = files.select("file", F.coalesce(F.sum("n_ids").over(before.orderBy("file")), F.lit(0)).alias("file_start"))
    starts = sizes.join(files, "file").select(
        "file",
        "chunk",
        (
            F.col("file_start") + F.coalesce(F.sum("n_ids").over(before.partitionBy("file").orderBy("chunk")), F.lit(0))
        ).alias("first"),
    )
    return chunks.join(saved(starts, "chunk-starts"), ["file", "chunk"]).mapInPandas(
        documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
