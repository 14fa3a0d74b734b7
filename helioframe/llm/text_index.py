"""Exact duplicates of texts by an extendible-hash index on shared files.

A text's key is a 64-bit hash. The index has a directory of 2^depth pointers, one for each value of the
key's first bits, and buckets of texts. The directory doubles until no bucket is overfull; buckets that
needn't split are shared by several pointers. Every bucket so holds a range of keys and belongs to one
task, which goes through it in the order of the keys. Different texts with equal keys form a chain, and
each text is compared with the chain byte by byte.

Many copies of a text don't crowd its bucket: they are joined where they are read, and only one text for
each of these heaps is moved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tasks import stage

BUCKET_BYTES = 8_000_000
HEAP_BYTES = 48_000_000
#: The directory has at most 2^20 pointers; with more data, buckets grow.
MOST_BITS = 20

HEAPS = "key long, packed binary, text_sha256 string, ids array<{id}>"


def normalised(text: str | None) -> bytes:
    """UTF-8 bytes with one space for each run of ASCII white space; null is empty."""
    raw = (text or "").encode("utf-8")
    words = b" ".join(raw.split())
    if not words:
        return raw[:1] and b" "
    return b" " * raw[:1].isspace() + words + b" " * raw[-1:].isspace()


def text_key(text: bytes) -> int:
    """Signed 64-bit hash of a text."""
    return int.from_bytes(xxhash.xxh64_digest(text), "big", signed=True)


def directory(sizes: np.ndarray, bucket_bytes: int) -> np.ndarray:
    """For each pointer, the number of leading bits that its bucket's keys share.

    ``sizes`` are the bytes of texts under each pointer of the largest directory, whose length is a power
    of two. The directory starts with one bucket and doubles while a bucket is overfull; overfull
    buckets are split by the next bit.
    """
    bits = np.zeros(1, np.int64)
    for depth in range(len(sizes).bit_length()):
        # Buckets that were not split have fewer bits than the directory and are left alone.
        overfull = (bits == depth) & (sizes.reshape(len(bits), -1).sum(axis=1) > bucket_bytes)
        if len(bits) == len(sizes) or not overfull.any():
            break
        bits = np.repeat(bits + overfull, 2)
    return np.repeat(bits, len(sizes) // len(bits))


def _heaps(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row for each distinct text among the rows that a task holds at a time, with their ids."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        heaps: dict[bytes, list] = {}
        held = 0

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(map(text_key, heaps), pa.int64()), pa.array(map(pack, heaps), pa.binary()),
                 pa.array([hashlib.sha256(t).hexdigest() for t in heaps]),
                 pa.array([sorted(ids, key=lambda i: (i is None, i)) for ids in heaps.values()],
                          pa.list_(kind))], names=["key", "packed", "text_sha256", "ids"])

        for batch in batches:
            kind = batch[0].type
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                text = normalised(text.as_py())
                if text not in heaps:
                    held += len(text)
                    heaps[text] = []
                heaps[text].append(doc_id)
                held += 8
                if held > HEAP_BYTES:
                    yield rows()
                    heaps, held = {}, 0
        if heaps:
            yield rows()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(gather, HEAPS.format(id=rows.schema["id"].dataType.simpleString()))


def same_text(packed: bytes, other: bytes) -> bool:
    """Whether two compressed texts are equal byte by byte."""
    unpack = zstandard.ZstdDecompressor().decompress
    return packed == other or unpack(packed) == unpack(other)


def chain_heaps(heaps: Iterator[tuple]) -> Iterator[tuple]:
    """``(heap, keep_heap, keep_id, group_size)`` for heaps ``(key, packed, heap, low, n)`` in the order
    of their keys; the kept heap of a text is the one with the smallest ``low``.

    Held in memory are the different texts of one key, and a few numbers for each of its heaps.
    """
    def groups(chain: list[tuple[bytes, list]]) -> Iterator[tuple]:
        for _, members in chain:
            _, low, keep = min((low is None, low, heap) for heap, low, _ in members)
            size = sum(n for _, _, n in members)
            yield from ((heap, keep, low, size) for heap, _, _ in members)

    current, chain = None, []
    for key, packed, heap, low, n in heaps:
        if key != current:
            yield from groups(chain)
            current, chain = key, []
        link = next((link for link in chain if same_text(link[0], packed)), None)
        if link is None:
            chain.append(link := (packed, []))
        link[1].append((heap, low, n))
    yield from groups(chain)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``(<id_col>, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are equal if their bytes are after each run of ASCII white space became one space; null counts
    as empty. Of each group the row with the smallest id is kept, exactly one even if rows repeat. Null
    ids come last. Other columns play no part, and an empty table gives an empty one.
    """
    heaps = stage(_heaps(docs, id_col, text_col).withColumn("heap", F.monotonically_increasing_id()),
                  "text-heaps")
    size = F.octet_length("packed")
    total = heaps.agg(F.sum(size)).first()[0] or 0
    # One bit more than even buckets need lets crowded ones split again.
    most = min(MOST_BITS, (total // bucket_bytes).bit_length() + 1)
    pointer = F.shiftrightunsigned("key", 64 - most).cast("int")
    sizes = np.zeros(2 ** most, np.int64)
    for at, n in heaps.groupBy(pointer).agg(F.sum(size)).collect():
        sizes[at] = n
    bits = directory(sizes, bucket_bytes)
    buckets = np.arange(len(bits)) >> (most - bits) << (most - bits)
    pointers = docs.sparkSession.createDataFrame(
        pa.table({"pointer": np.arange(len(bits), dtype=np.int32), "bucket": buckets}))
    id_type = heaps.schema["ids"].dataType.elementType

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(column.to_pylist() for column in batch.columns))

        found = chain_heaps(rows())
        while part := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*part), kinds)],
                                             names=["heap", "keep_heap", "keep_id", "group_size"])

    from pyspark.sql.pandas.types import to_arrow_type
    kinds = [pa.int64(), pa.int64(), to_arrow_type(id_type), pa.int64()]
    # The directory's length is limited, so every task can have it.
    groups = (heaps.select("key", "packed", "heap", F.col("ids")[0].alias("low"),
                           F.size("ids").cast("long").alias("n"), pointer.alias("pointer"))
              .join(F.broadcast(pointers), "pointer")
              .repartition(len(np.unique(buckets)), "bucket").sortWithinPartitions("key")
              .select("key", "packed", "heap", "low", "n")
              .mapInArrow(own, f"heap long, keep_heap long, keep_id {id_type.simpleString()}, "
                               "group_size long"))
    return (heaps.select("heap", "text_sha256", "ids").join(groups, "heap")
            .select("*", F.posexplode("ids").alias("place", "id"))
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    ((F.col("heap") == F.col("keep_heap")) & (F.col("place") == 0)).alias("kept"),
                    "text_sha256"))
