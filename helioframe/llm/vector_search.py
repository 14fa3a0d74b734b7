"""Exact inner-product top-k by columnar branch and bound.

Vectors are kept in blocks with one row for each dimension. A query's scores grow dimension block
by dimension block; what the remaining dimensions can still add is bounded by the product of the
remaining lengths, and candidates that can't reach the k-th best score are dropped on the way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tasks import stage

STEP = 16
BLOCK_ROWS = 4096
QUERY_ROWS = 256
#: Scores below these are exact in floating point, and as sums of 64-bit integers.
LARGEST_BOUND, LARGEST_SUM = 2.0 ** 52, 2.0 ** 62


def tails(columns: np.ndarray) -> np.ndarray:
    """For each step, the length of what is left of every vector after it."""
    squares = columns.astype(np.float64) ** 2
    sums = np.add.reduceat(squares, np.arange(0, len(columns), STEP), axis=0)
    return np.sqrt(np.cumsum(sums[::-1], axis=0)[::-1] - sums)


def block_top_k(query: np.ndarray, query_tails: np.ndarray, columns: np.ndarray,
                column_tails: np.ndarray, alive: np.ndarray, k: int
                ) -> tuple[np.ndarray, np.ndarray]:
    """``(positions, scores)`` of those of the candidates ``alive`` that can be among the ``k``
    best of a block, ties included."""
    scores = np.zeros(len(alive), np.int64)
    for step, at in enumerate(range(0, len(query), STEP)):
        part = columns[at:at + STEP]
        part = part if len(alive) == columns.shape[1] else part[:, alive]
        scores += query[at:at + STEP] @ part
        # Rounding moves a bound by far less than one.
        room = query_tails[step] * column_tails[step][alive] * (1 + 1e-9) + 1e-6
        if len(alive) > k:
            least = np.partition(scores - room, len(alive) - k)[len(alive) - k]
            keep = scores + room >= least
            alive, scores = alive[keep], scores[keep]
    return alive, scores


def exact_top_k(query: np.ndarray, columns: np.ndarray, alive: np.ndarray, k: int, reach: float
                ) -> tuple[np.ndarray, np.ndarray]:
    """Like ``block_top_k``, for scores up to ``reach`` that are too large for bounds in floating point."""
    kind = np.int64 if reach < LARGEST_SUM else object
    scores = query.astype(kind) @ columns[:, alive].astype(kind)
    if len(alive) > k:
        keep = (scores >= np.sort(scores)[-k]).astype(bool)
        alive, scores = alive[keep], scores[keep]
    if kind is object and any(not -2**63 < score < 2**63 for score in scores):
        raise OverflowError("the score of a nearest vector exceeds 64 bits")
    return alive, scores.astype(np.int64)


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """``(dims, block, blocks, ids, values)``: vectors of equal dimension, about ``rows`` a block."""
    sizes = vectors.groupBy("dims").agg(F.ceil(F.count("*") / rows).alias("blocks"))
    return stage(vectors.join(sizes, "dims")
                 .groupBy("dims", F.expr("pmod(xxhash64(id, vector), blocks)").alias("block"),
                          "blocks")
                 .agg(F.collect_list("id").alias("ids"), F.collect_list("vector").alias("values")),
                 name)


def _matrix(values: pa.Scalar) -> np.ndarray:
    """Columns of integers, one row for each dimension."""
    rows = values.values
    return np.ascontiguousarray(rows.flatten().to_numpy().reshape(len(rows), -1).T)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row: ``(query_id, rank, id,
    score)``, the id under the name ``id_col``.

    Components count as ``floor(scale * x)``. Every row with another id is a candidate; ties go to
    the smaller id. Rows with a null id, a null or empty vector, or a component that is null or not
    finite take no part. Components and results beyond 64 bits are an error. Vectors are compared with those of the same dimension. Of
    query rows with equal ids one is searched for; as candidates, repeated rows all count.
    """
    usable = F.expr(f"size({vector_col}) > 0 and forall({vector_col}, x -> x is not null and "
                    "not isnan(x) and abs(x) < double('infinity'))")
    whole = F.expr(f"transform({vector_col}, x -> if(abs({scale} * cast(x as double)) < 9e18D, "
                   f"cast(floor({scale} * cast(x as double)) as long), "
                   "cast(raise_error('a vector component exceeds 64 bits') as long)))")
    numbers = (vectors.filter(F.col(id_col).isNotNull() & usable)
               .select(F.col(id_col).alias("id"), whole.alias("vector"),
                       F.size(vector_col).alias("dims"), is_query.alias("asked")))
    candidates = _blocks(numbers, BLOCK_ROWS, "vectors")
    queries = _blocks(numbers.filter("asked").dropDuplicates(["id"]), QUERY_ROWS, "queries")
    # Each pair of blocks is a row of its own, so the work spreads over all tasks.
    pairs = (queries.select("dims", F.col("ids").alias("query_ids"), F.col("values").alias("queries"))
             .join(candidates.select("dims", "blocks").distinct(), "dims")
             .withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)")))
             .join(candidates.drop("blocks"), ["dims", "block"]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, queries_, ids, values = (batch.column(c)[row] for c in range(4))
                query_ids, ids = (x.values.to_numpy() for x in (query_ids, ids))
                asked, columns = _matrix(queries_), _matrix(values)
                asked_tails, column_tails = tails(asked), tails(columns)
                reach = (np.linalg.norm(asked.astype(float), axis=0)
                         * np.linalg.norm(columns.astype(float), axis=0).max())
                found = []
                for q, query_id in enumerate(query_ids):
                    others = np.flatnonzero(ids != query_id)
                    if reach[q] < LARGEST_BOUND:
                        at, scores = block_top_k(asked[:, q], asked_tails[:, q], columns,
                                                 column_tails, others, k)
                    else:
                        at, scores = exact_top_k(asked[:, q], columns, others, k, reach[q])
                    best = np.lexsort((ids[at], -scores))[:k]
                    found.append((np.full(len(best), query_id), ids[at[best]], scores[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                                 names=["query_id", "id", "score"])

    found = (pairs.select("query_ids", "queries", "ids", "values")
             .mapInArrow(search, "query_id long, id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
