"""Packing token sequences of limited length by best-two-fit.

Which piece goes where depends on lengths alone, and there are at most as many lengths as a
sequence has places. So the packing is planned on the number of pieces of each length, which is
small whatever the size of the corpus, and the pieces then take the places planned for their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from .byte_bpe import encode, load_encoding, tokenizer_file
from .tasks import record, slices, stage

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0

PIECES = record(piece="integer", start="long", length="long", ids_crc32="long",
                **{"task of piece": "integer", "nth of piece": "long"})


@dataclass
class Plan:
    """Places for pieces: the k-th piece of ``length`` with ``first <= k < first + times`` starts
    at ``offset`` of sequence ``sequence + k - first``. Rows are in order of (length, first)."""
    length: list[int] = field(default_factory=list)
    first: list[int] = field(default_factory=list)
    times: list[int] = field(default_factory=list)
    sequence: list[int] = field(default_factory=list)
    offset: list[int] = field(default_factory=list)


def _fill(counts: np.ndarray, capacity: int) -> list[int]:
    """Lengths of one sequence by best-two-fit, taken from ``counts[length]``."""
    left = counts.copy()
    chosen: list[int] = []
    gap = capacity
    while (fits := np.flatnonzero(left[1:gap + 1])).size:
        chosen.append(int(fits[-1]) + 1)
        left[chosen[-1]] -= 1
        gap -= chosen[-1]
    if gap and len(chosen) > 1:
        smallest = chosen[-1]
        room = gap + smallest
        lengths = np.flatnonzero(left[:room])
        if lengths.size:
            # For each first document, the longest second one that still fits beside it.
            at = np.searchsorted(lengths, room - lengths, side="right") - 1
            at -= (at >= 0) & (lengths[at] == lengths) & (left[lengths] < 2)
            total = np.where(at >= 0, lengths + lengths[at], 0)
            best = int(total.argmax())
            if total[best] > smallest:
                chosen[-1:] = [int(lengths[best]), int(lengths[at[best]])]
    return chosen


def plan_packing(counts: np.ndarray, capacity: int) -> Plan:
    """Plan places for ``counts[length]`` pieces of each length from 1 to ``capacity``.

    Each step fills one sequence greedily with the longest pieces that fit, then replaces its
    smallest piece by two others if they fill it better, and repeats the result for as long as all
    its lengths last. A step uses up a length or nearly so, which bounds the number of steps.
    """
    counts = counts.astype(np.int64).copy()
    taken = np.zeros_like(counts)
    rows, sequence = [], 0
    while counts.any():
        lengths = _fill(counts, capacity)
        kinds, each = np.unique(lengths, return_counts=True)
        times = int((counts[kinds] // each).min())
        offset = 0
        for length in lengths:
            rows.append((length, int(taken[length]), times, sequence, offset))
            taken[length] += times
            offset += length
        counts[kinds] -= times * each
        sequence += times
    rows.sort()
    return Plan(*map(list, zip(*rows))) if rows else Plan()


def token_pieces(docs: DataFrame, text_col: str, capacity: int, vocabulary: str | None) -> DataFrame:
    """``docs`` without its text, one row for each piece of its token ids.

    A document's ids are those of its text and an end id; more than ``capacity`` of them are cut so
    that all pieces but the first are full. The last column numbers the pieces of equal length in a task.
    """
    kept = [c for c in docs.columns if c != text_col]
    fields = docs.select(*[f"`{c}`" for c in kept]).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = vocabulary or tokenizer_file(VOCABULARY)
        encoding, tokenizer = load_encoding(path), Tokenizer.from_file(path)
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows, of, at = [], [], 0
            for texts in slices(batch.column(len(kept)), 2_000_000):
                for text in texts:
                    if any(s in text for s in special):
                        ids = tokenizer.encode(text, add_special_tokens=False).ids
                    else:
                        ids = encode(encoding, text)
                    ids = np.array([*ids, END_ID], "<u4")
                    start, end = 0, len(ids) % capacity or capacity
                    for piece in range(-(-len(ids) // capacity)):
                        length = end - start
                        rows.append((piece, start, length, zlib.crc32(ids[start:end].tobytes()),
                                     task, int(seen[length])))
                        seen[length] += 1
                        of.append(at)
                        start, end = end, end + capacity
                    at += 1
            columns = [c.take(pa.array(of, pa.int64())) for c in batch.columns[:len(kept)]]
            numbers = zip(*rows) if rows else [()] * 6
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            columns += [pa.array(x, kind) for x, kind in zip(numbers, kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = StructType(fields.fields + PIECES.fields)
    names = schema.names
    return docs.select(*[f"`{c}`" for c in kept], text_col).mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, text_col: str = "text", capacity: int = 2048,
                   vocabulary: str | None = None) -> DataFrame:
    """Pack all ``docs`` into sequences of at most ``capacity`` tokens.

    Returns the columns of ``docs`` without the text, and for each piece: ``piece`` (from 0),
    ``start`` and ``length`` in its document's ids, ``ids_crc32`` of its little-endian 32-bit ids,
    ``sequence_id`` and ``offset``, its place. Columns of ``docs`` with these names are replaced.
    A null text is an empty one, which is the end id alone. No documents give no rows.
    """
    own = {"piece", "start", "length", "ids_crc32", "sequence_id", "offset"}
    docs = docs.drop(*(own - {text_col}))
    pieces = stage(token_pieces(docs, text_col, capacity, vocabulary), "pieces")
    each_task = pieces.groupBy("task of piece", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task of piece").rowsBetween(
        Window.unboundedPreceding, -1)
    before = each_task.select("task of piece", "length",
                              F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("pieces before"))
    # At most ``capacity`` rows, one for each length.
    totals = each_task.groupBy("length").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(capacity + 1, np.int64)
    for row in totals:
        counts[row.length] = row.n
    plan = plan_packing(counts, capacity)
    length, first, sequence, offset = (np.array(x, np.int64) for x in (
        plan.length, plan.first, plan.sequence, plan.offset))
    placed = pieces.join(before, ["task of piece", "length"])
    rank = F.col("nth of piece") + F.col("pieces before")

    @F.arrow_udf("sequence_id long, offset long")
    def place(of_length: pa.Array, rank: pa.Array) -> pa.Array:
        # Ranks are below 2**48, so both fit one sortable number.
        key = (of_length.to_numpy() << 48) + rank.to_numpy()
        at = np.searchsorted((length << 48) + first, key, side="right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(sequence[at] + rank.to_numpy() - first[at]), pa.array(offset[at])],
            names=["sequence_id", "offset"])

    kept = [f"`{c}`" for c in docs.columns if c != text_col]
    return (placed.withColumn("place of piece", place("length", rank))
            .select(*kept, "piece", "start", "length", "ids_crc32", F.col("place of piece")["sequence_id"]
                    .alias("sequence_id"), F.col("place of piece")["offset"].alias("offset")))
