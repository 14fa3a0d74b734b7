"""Helpers shared by the operators: staged tables and Arrow functions over texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from ..plans.workspace import run_folder


def record(**kinds: str) -> StructType:
    """A struct type of fields with the given names and simple types."""
    fields = StructType()
    for name, kind in kinds.items():
        fields = fields.add(name, kind)
    return fields


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    Later steps then read columns of finished files, so a lost executor costs no recomputation.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_rows_of(rows: DataFrame, label_col: str, share: Column, most: int, id_col: str,
                   text_col: str) -> DataFrame:
    """About ``share`` of the rows of each label, and at most ``most``, by the hash of id and text.

    Copies of a text under different ids are chosen independently of each other; rows that repeat id and
    text count once. Only hashes are ranked, and the texts of chosen rows are gathered by their hash.
    """
    place = F.xxhash64(id_col, text_col, F.lit("sample"))
    chosen = (rows.select(label_col, text_col, place.alias("place in sample"))
              .filter(F.pmod("place in sample", F.lit(1_000_000)) / 1e6 < share))
    first = Window.partitionBy(label_col).orderBy("place in sample")
    last = (chosen.select(label_col, "place in sample").distinct()
            .withColumn("number in sample", F.row_number().over(first))
            .filter(F.col("number in sample") <= most)
            .groupBy(label_col).agg(F.max("place in sample").alias("last in sample")))
    # One row for each label, which callers list anyway; sent along, it leaves the texts where they are.
    return (chosen.join(F.broadcast(last), label_col).filter(F.col("place in sample") <= F.col("last in sample"))
            .groupBy(label_col, "place in sample").agg(F.first(text_col).alias(text_col))
            .select(label_col, text_col))


def text_function(start: Callable[[], Callable[[list[str]], list]], result: DataType,
                  slice_chars: int = 2_000_000):
    """An Arrow function of a text column.

    ``start`` runs once in each task and returns the work: a function from a list of texts (null
    becomes the empty text) to a list of results, one for each. Texts are handed over in slices of
    about ``slice_chars`` characters, which bounds memory whatever their lengths.
    """
    arrow_type = to_arrow_type(result)
    names = result.names if isinstance(result, StructType) else None

    @F.arrow_udf(result)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = start()
        for batch in batches:
            parts = []
            for texts in slices(batch, slice_chars):
                rows = work(texts)
                if names:
                    rows = [dict(zip(names, row)) for row in rows]
                parts.append(pa.array(rows, type=arrow_type))
            yield pa.concat_arrays(parts) if parts else pa.array([], type=arrow_type)

    return apply


def slices(batch: pa.Array, slice_chars: int) -> Iterator[list[str]]:
    """The texts of ``batch`` in consecutive lists of about ``slice_chars`` characters."""
    texts, size = [], 0
    for value in batch:
        text = value.as_py() or ""
        texts.append(text)
        size += len(text)
        if size >= slice_chars:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts
