"""Short codes for vectors: Lloyd's algorithm on parts of the vectors, in whole numbers.

Vectors are cut into parts, and each part is replaced by the number of the nearest entry in a codebook
for its position. Entries settle within a few rounds, so a round works on what moved: a part whose
entry stayed where it was keeps its stored distance and is compared with the moved entries only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.workspace import run_folder
from ..sources.sinks import _fs_path

#: Distances and sums of numbers up to this size fit 64 bits; beyond it Python's integers are used.
LARGEST = 2 ** 24


def nearest(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest of ``entries`` for each row, the lower of equally near ones, and the
    squared distance."""
    away = ((part[:, None, :] - entries[None]) ** 2).sum(axis=2)
    codes = away.argmin(axis=1)
    return codes, away[np.arange(len(part)), codes]


def reassign(part: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray,
             distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entries after some ``moved``, given those from before and their distances.

    An entry that stayed can't become nearer than the stored one, so rows whose own entry stayed look
    at moved entries only. The others look at all.
    """
    codes, distances = codes.copy(), distances.copy()
    lost = moved[codes]
    codes[lost], distances[lost] = nearest(part[lost], entries)
    active, settled = np.flatnonzero(moved), np.flatnonzero(~lost)
    if active.size and settled.size:
        found, away = nearest(part[settled], entries[active])
        found = active[found]
        closer = (away < distances[settled]) | (away == distances[settled]) & (found < codes[settled])
        codes[settled[closer]], distances[settled[closer]] = found[closer], away[closer]
    return codes, distances


def _numbers(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix with one row for each."""
    values = column.flatten().to_numpy().reshape(len(column), -1)
    return values if not values.size or np.abs(values).max() < LARGEST else values.astype(object)


def _assign(state: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``state`` with the codes and distances for the codebooks ``books`` (part, entry, place)."""
    if np.abs(books).max() >= LARGEST:
        books = books.astype(object)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _numbers(batch["vector"])
            width = books.shape[2]
            before = batch["codes"], batch["distances"]
            codes, distances = (c.flatten().to_numpy().reshape(-1, len(books)) for c in before)
            found = [reassign(vectors[:, p * width:(p + 1) * width], book, moved[p], codes[:, p],
                              distances[:, p]) for p, book in enumerate(books)]
            ends = np.arange(0, len(vectors) * len(books) + 1, len(books), dtype=np.int32)
            new = [pa.ListArray.from_arrays(ends, pa.array(np.column_stack(x).ravel(), kind))
                   for x, kind in zip(zip(*found), (pa.int32(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["vector"], *new],
                                             names=["row", "vector", "codes", "distances"])

    return state.mapInArrow(work, state.schema)


def _updated(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of their parts; unused ones stay.

    Every task returns one partial sum for each number in the codebooks, so what reaches the driver
    has the size of the codebooks.
    """
    shape = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(shape, object), np.zeros(shape[:2], np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _numbers(batch["vector"]).reshape(-1, shape[0], shape[2])
            codes = batch["codes"].flatten().to_numpy().reshape(-1, shape[0])
            for part in range(shape[0]):
                added = np.zeros(shape[1:], vectors.dtype)
                np.add.at(added, codes[:, part], vectors[:, part])
                total[part] += added
                n[part] += np.bincount(codes[:, part], minlength=shape[1])
        if n.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size)), pa.array(total.ravel().tolist(), pa.int64()),
                 pa.array(np.repeat(n.ravel(), shape[2]))], names=["place", "total", "n"])

    found = (state.select("vector", "codes").mapInArrow(sums, "place long, total long, n long")
             .groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
             .filter("n > 0").collect())
    new = books.copy()
    for place, total, n in found:
        new.flat[place] = total // n
    return new


class _Rounds:
    """Tables of consecutive rounds in a folder of their own, of which only the last is kept."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.last = spark, run_folder(spark, "vector-codes"), None

    def next(self, state: DataFrame) -> DataFrame:
        number = 0 if self.last is None else self.last + 1
        state.write.parquet(f"{self.folder}/{number}")
        if self.last is not None:
            fs, old = _fs_path(self.spark, f"{self.folder}/{self.last}")
            fs.delete(old, True)
        self.last = number
        return self.spark.read.schema(state.schema).parquet(f"{self.folder}/{number}")


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
             parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
             ) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``codes`` and ``error`` in place of the vector, and the codebooks.

    Components count as ``floor(scale * x)``. The codebooks start as the parts of the vectors with the
    ``entries`` smallest ids (of equal ids, the smaller vectors), and have the shape (part, entry,
    place in the part). ``codes`` lists a vector's entries, from 0, and ``error`` is its squared
    distance from them.

    Rows with a null or empty vector or a component that is null or not finite are left out. Repeated
    rows count as often as they occur, null ids come last, and earlier columns named ``codes`` or
    ``error`` are replaced. Fewer vectors than ``entries`` give smaller codebooks, none gives empty
    ones. Vectors of different lengths, or of one that isn't a multiple of ``parts``, are an error, as
    are numbers beyond 64 bits.
    """
    usable = F.expr(f"size(`{vector_col}`) > 0 and forall(`{vector_col}`, x -> x is not null and "
                    "not isnan(x) and abs(x) < double('infinity'))")
    whole = F.expr(f"transform(`{vector_col}`, x -> if(abs({scale} * cast(x as double)) < 9e18D, "
                   f"cast(floor({scale} * cast(x as double)) as long), "
                   "cast(raise_error('a vector component exceeds 64 bits') as long)))")
    others = [c for c in vectors.columns if c not in (vector_col, "codes", "error")]
    kept = vectors.filter(usable)
    first = (kept.select(F.col(id_col).alias("id"), whole.alias("vector"))
             .orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect())
    shortest, longest = kept.agg(F.min(F.size(vector_col)), F.max(F.size(vector_col))).first()
    if shortest != longest or (longest or 0) % parts:
        raise ValueError(f"vectors of {shortest} to {longest} components can't be cut into {parts} "
                         "equal parts")
    width = (longest or 0) // parts
    books = np.array([row["vector"] for row in first], np.int64).reshape(len(first), parts, width)
    books = books.transpose(1, 0, 2)
    state = kept.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"),
                        whole.alias("vector"),
                        F.array_repeat(F.lit(0), parts).alias("codes"),
                        F.array_repeat(F.lit(0).cast("long"), parts).alias("distances"))
    if first:
        moved, tables = np.ones(books.shape[:2], bool), _Rounds(vectors.sparkSession)
        for _ in range(rounds):
            state = tables.next(_assign(state, books, moved))
            new = _updated(state, books)
            moved, books = (new != books).any(axis=2), new
            if not moved.any():
                break
        state = tables.next(_assign(state, books, moved))
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, x: total + x)
    return state.select("row.*", "codes", error.alias("error")), books
