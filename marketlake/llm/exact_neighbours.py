"""The highest inner products of query vectors with all others, found exactly.

A Voronoi join: a few vectors serve as pivots, and every row belongs to the cell of its
nearest pivot. With one more component, chosen to give all rows the same length, high
inner products are short distances, so the triangle inequality applies:

1. Each cell is summed up by its rows' distances to the pivot. These summaries bound how
   far the k-th neighbour of any query of a cell can be.
2. A row is copied to a cell of queries only if that bound leaves it a chance.
3. Queries of a cell meet the rows copied there, in blocks of bounded size, and the best
   of all blocks win.

Where vectors form clusters, most copies are saved. Without clusters the bounds exclude
little and every query meets almost every row, which is what an exact answer then takes.
Vectors hold whole numbers, so scores are exact, and ties mean something.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import saved

PIVOTS = 16
QUERY_ROWS = 4096  # queries that one task answers at a time
DATA_ROWS = 16384  # rows that it compares them with
_BLOCK_SCORES = 1 << 22


def _score_type(largest: float) -> type:
    """The fastest number type that holds every whole number up to ``largest`` exactly."""
    if largest < 1 << 24:
        return np.float32
    return np.float64 if largest < 1 << 53 else object


def top_scores(queries: np.ndarray, data: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, row number and score of each query's ``k`` best rows, ties to earlier rows.

    ``own`` is the row of each query itself, which is left out, or -1.
    """
    found = [np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=data.dtype)]
    least = None
    step = max(k + 2, _BLOCK_SCORES // max(1, len(queries)))
    for start in range(0, len(data), step):
        scores = queries @ data[start : start + step].T
        if least is None:  # the k best besides the query itself are among the k + 1 best
            at = max(0, scores.shape[1] - k - 1)
            query, row = np.nonzero(scores >= np.partition(scores, at, axis=1)[:, at, None])
        else:  # a later row must score more than the k-th so far
            query, row = np.nonzero(scores > least[:, None])
        other = own[query] != row + start
        query, row = query[other], row[other]
        found = [np.concatenate(pair) for pair in zip(found, (query, row + start, scores[query, row]))]
        sizes = found[2] if data.dtype != object else np.unique(found[2], return_inverse=True)[1]
        order = np.lexsort((found[1], -sizes, found[0]))
        query = found[0][order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order, rank = order[rank < k], rank[rank < k]
        found = [column[order] for column in found]
        least = np.full(len(queries), -math.inf, dtype=data.dtype)  # below k rows, anything will do
        least[found[0][rank == k - 1]] = found[2][rank == k - 1]
    return found[0], found[1], found[2]


def _vectors(packed: pd.Series, stored: str, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed), dtype=stored).reshape(len(packed), size)


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(((points[:, None, :] - pivots[None]) ** 2).sum(axis=2))


def farthest_neighbour(radius: float, reach: np.ndarray, k: int) -> float:
    """How far the ``k``-th neighbour of any query can be that lies within ``radius`` of its pivot.

    ``reach`` holds distances from that pivot to rows, or more; one row may be the query.
    """
    return radius + float(np.partition(reach, k)[k]) if len(reach) > k else math.inf


def reached(gap: float, radius: float, bound: float) -> tuple[float, float]:
    """The distances from another pivot, ``gap`` away, at which a row can be within ``bound`` of such a query."""
    return gap - radius - bound, gap + radius + bound


def nearest_by_product(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    row_id: str = "vec_id",
    vector: str = "vector",
    pivots: int = PIVOTS,
    query_rows: int = QUERY_ROWS,
    data_rows: int = DATA_ROWS,
) -> DataFrame:
    """Return (``query_id``, ``rank``, ``row_id``, ``score``): the ``k`` best rows for each query.

    ``vector`` is an array of whole numbers, ``is_query`` says which rows are queries, and
    all rows but the query itself are candidates. Rank 1 has the highest inner product;
    equal scores go to the smaller id. Fewer rows than ``k`` give fewer ranks. Rows with a
    null id, a null vector or a null in it take no part. Shorter vectors count as if they
    ended in zeros. Rows that repeat an id are candidates and queries of their own.
    """
    spark = vectors.sparkSession
    numbers = F.col(vector).cast("array<bigint>")
    whole = F.col(row_id).isNotNull() & F.col(vector).isNotNull() & F.forall(numbers, lambda x: x.isNotNull())
    rows = saved(
        vectors.where(whole).select(
            F.col(row_id).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"), numbers.alias("vector")
        ),
        "vectors",
    ).withColumn("row", F.monotonically_increasing_id())
    real = F.transform("vector", lambda x: x.cast("double"))
    size, largest, longest = rows.agg(
        F.max(F.size("vector")),
        F.max(F.array_max(F.transform(real, F.abs))),
        F.max(F.aggregate(real, F.lit(0.0), lambda total, x: total + x * x)),
    ).first()
    size, largest, longest = max(size or 0, 1), largest or 0.0, longest or 0.0
    stored = next(f"<i{width}" for width in (1, 2, 4, 8) if largest < 1 << (8 * width - 1) or width == 8)
    score_type = _score_type(longest)

    def padded(column: pd.Series) -> np.ndarray:
        full = np.zeros((len(column), size), dtype=stored)
        for k, values in enumerate(column):
            full[k, : len(values)] = values
        return full

    def raised(points: np.ndarray) -> np.ndarray:
        """The rows as points of one length, by one more component."""
        points = points.astype(np.float64)
        return np.c_[points, np.sqrt(np.maximum(0, longest - (points**2).sum(axis=1)))]

    drawn = rows.orderBy(F.xxhash64("id", "row"), "row").select("vector").limit(pivots).toPandas()
    centres = raised(padded(drawn["vector"]))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = padded(batch["vector"])
            flat = np.c_[whole.astype(np.float64), np.zeros(len(whole))]
            near, near_flat = (_distances(points, centres) for points in (raised(whole), flat))
            yield pd.DataFrame(
                {
                    "id": batch["id"],
                    "row": batch["row"],
                    "asks": batch["asks"],
                    "packed": [values.tobytes() for values in whole],
                    "cell": near.argmin(axis=1),
                    "distance": near.min(axis=1),
                    "query_cell": near_flat.argmin(axis=1),
                    "query_distance": near_flat.min(axis=1),
                }
            )

    placed = saved(
        rows.mapInPandas(
            assign,
            "id bigint, row bigint, asks boolean, packed binary, cell int, distance double, query_cell int, query_distance double",
        ),
        "cells",
    )
    nearest = Window.partitionBy("cell").orderBy("distance")
    closest = placed.select("cell", "distance", F.row_number().over(nearest).alias("nth")).where(F.col("nth") <= k + 1)
    close = closest.toPandas()  # k + 1 distances for each pivot
    asked = placed.where("asks").groupBy("query_cell").agg(F.max("query_distance"), F.count("*")).collect()
    parts = max(1, math.ceil(placed.count() / data_rows))

    slack = 1e-6 * (1 + math.sqrt(longest))  # more than rounding can add up to
    limits = []
    for cell, radius, count in asked:
        gaps = _distances(centres[[cell]], centres)[0]
        bound = farthest_neighbour(radius, gaps[close["cell"]] + close["distance"], k) + slack
        chunks = math.ceil(count / query_rows)
        limits += [(cell, chunks, other, *reached(float(gap), radius, bound)) for other, gap in enumerate(gaps)]
    table = F.broadcast(  # one row per pair of pivots
        spark.createDataFrame(limits, "query_cell int, chunks int, cell int, least double, most double")
    )
    # Both sides need keys of one type, or equal keys would go to different tasks.
    part, chunk = (F.pmod(F.xxhash64("row"), n).cast("int") for n in (F.lit(parts), F.col("chunks")))
    copied = (
        placed.join(table, "cell")
        .where(F.col("distance").between(F.col("least"), F.col("most")))
        .select(
            "id",
            "row",
            "packed",
            table["query_cell"],
            F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"),
            part.alias("part"),
        )
    )
    sizes = table.select("query_cell", "chunks").distinct()
    asking = (
        placed.where("asks")
        .join(F.broadcast(sizes), "query_cell")
        .select(
            F.col("id").alias("query_id"),
            F.col("row").alias("query_row"),
            F.col("packed").alias("wanted"),
            F.col("query_cell").alias("asking_cell"),
            chunk.alias("asking_chunk"),
            F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("asking_part"),
        )
    )

    def solve(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        data = data.sort_values(["id", "row"], ignore_index=True)
        own = pd.Series(data.index, index=data["row"]).reindex(queries["query_row"], fill_value=-1).to_numpy()
        sides = (_vectors(packed, stored, size).astype(score_type) for packed in (queries["wanted"], data["packed"]))
        query, row, score = top_scores(*sides, own, k)
        return pd.DataFrame(
            {
                "query_id": queries["query_id"].to_numpy()[query],
                "query_row": queries["query_row"].to_numpy()[query],
                "row_id": data["id"].to_numpy()[row],
                "row": data["row"].to_numpy()[row],
                "score": score.astype(np.int64),
            }
        )

    best = (
        asking.groupBy("asking_cell", "asking_chunk", "asking_part")
        .cogroup(copied.groupBy("query_cell", "chunk", "part"))
        .applyInPandas(solve, "query_id bigint, query_row bigint, row_id bigint, row bigint, score bigint")
    )
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "row_id", "row")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("row_id").alias(row_id), "score")
