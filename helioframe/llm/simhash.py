"""Near-duplicate texts by SimHash fingerprints.

A text's fingerprint has 64 bits: bit *b* is set if it is set in more than half of the hashes of
the text's word shingles. Fingerprints that differ in few bits are linked, and linked texts form
groups. All links are found exactly, by comparing tiles of fingerprints.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from .components import connected_components
from .tasks import stage, text_function

HASH_SEED = 42
SEGMENTS = 4
SEGMENT_BITS = 64 // SEGMENTS
TILE_ROWS = 8192


def shingle_hashes(text: str, words_each: int) -> np.ndarray:
    """XXH64 of every run of ``words_each`` words, A-Z in lower case, joined by single spaces.

    Words are separated by ASCII white space. A text with fewer words has one shingle, all of it;
    a text with none has no shingle.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    spans = zip(starts, ends[words_each - 1:] or ends[-1:])
    return np.fromiter((digest(joined[a:b - 1], HASH_SEED) for a, b in spans), np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The signed 64-bit number whose bits are set in more than half of ``hashes``."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_280):
        part = hashes[at:at + 65_280]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        # Eight counters of one byte lie in each word; 255 rows can't overflow them.
        sums = np.add.reduceat(bits.view(np.uint64), np.arange(0, len(part), 255), axis=0)
        counts += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, words_each: int = 3) -> Column:
    """Fingerprint of a text column, as a signed long; zero for null and texts without words."""
    def start():
        return lambda texts: [majority_bits(shingle_hashes(t, words_each)) for t in texts]
    return text_function(start, LongType())(text)


def _merge(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``labels`` (each node's smallest known partner) after joining nodes ``i`` and ``j``."""
    while (labels[i] != labels[j]).any():
        low = np.minimum(labels[i], labels[j])
        np.minimum.at(labels, labels[i], low)
        np.minimum.at(labels, labels[j], low)
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def tile_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between two tiles of fingerprints at most ``radius`` bits apart.

    Returned are at most as many links as there are fingerprints: a forest that connects
    everything the full set of links connects.
    """
    both = np.concatenate([left, right])
    labels = np.arange(len(both))
    rows = max(1, 2_000_000 // len(right))
    for at in range(0, len(left), rows):
        # Of signed numbers, only the bits of the absolute value would count.
        apart = np.bitwise_count((left[at:at + rows, None] ^ right[None, :]).view(np.uint64))
        i, j = np.nonzero(apart <= radius)
        labels = _merge(labels, i + at, j + len(left))
    linked = np.flatnonzero(labels != np.arange(len(both)))
    return both[linked], both[labels[linked]]


def _neighbour_tiles(radius: int) -> list[int]:
    """Differences between the numbers of tiles that can hold linked fingerprints.

    Two fingerprints within the radius have segment counts that differ by at most the radius in
    total. Of each two opposite differences one is listed, and zero.
    """
    steps = [d for d in itertools.product(range(-radius, radius + 1), repeat=SEGMENTS)
             if sum(map(abs, d)) <= radius]
    return [sum(x << (6 * k) for k, x in enumerate(d)) for d in steps if d >= (0,) * SEGMENTS]


def fingerprint_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """``(node, other)`` links that connect all ``fingerprint`` values within ``radius`` bits.

    Fingerprints are dealt into tiles by the bit counts of their four 16-bit segments, and tiles
    of more than ``TILE_ROWS`` into blocks. Pairs of tiles whose counts differ by more than the
    radius are skipped; every other pair of blocks is one row, compared by one call, so work
    spreads evenly even if one tile holds a large part of all fingerprints.
    """
    value = F.col("fingerprint")
    counts = [F.bit_count(F.shiftrightunsigned(value, k * SEGMENT_BITS)
                          .bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))) for k in range(SEGMENTS)]
    # Six bits hold a count of up to 16 and keep neighbours of the smallest and largest apart.
    tile = sum(((c + 8) * (1 << (6 * k)) for k, c in enumerate(counts)), F.lit(0)).cast("int")
    tiled = fingerprints.select("fingerprint").distinct().select("fingerprint", tile.alias("tile"))
    sizes = tiled.groupBy("tile").agg(F.ceil(F.count("*") / TILE_ROWS).alias("blocks"))
    blocks = stage(tiled.join(sizes, "tile")
                   .groupBy("tile", F.expr("pmod(xxhash64(fingerprint), blocks)").alias("block"),
                            "blocks")
                   .agg(F.collect_list("fingerprint").alias("values")), "tiles")
    steps = F.array(*[F.lit(d) for d in _neighbour_tiles(radius)])
    sizes = blocks.select(F.col("tile").alias("to_tile"), F.col("blocks").alias("to_blocks")).distinct()
    pairs = (blocks.select("tile", "block", F.explode(steps).alias("step"))
             .withColumn("to_tile", F.expr("tile + step"))
             .join(sizes, "to_tile")
             .withColumn("to_block", F.explode(F.expr("sequence(0L, to_blocks - 1)")))
             .filter("step <> 0 or block <= to_block"))
    left = blocks.select("tile", "block", F.col("values").alias("left"))
    right = blocks.select(F.col("tile").alias("to_tile"), F.col("block").alias("to_block"),
                          F.col("values").alias("right"))
    compared = (pairs.join(left, ["tile", "block"]).join(right, ["to_tile", "to_block"])
                .select("left", "right"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, others = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for a, b in zip(batch.column(0), batch.column(1)):
                node, other = tile_links(a.values.to_numpy(), b.values.to_numpy(), radius)
                nodes.append(node)
                others.append(other)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(nodes)), pa.array(np.concatenate(others))],
                names=["node", "other"])

    return compared.mapInArrow(compare, "node long, other long")


def fingerprint_groups(fingerprints: DataFrame, radius: int) -> DataFrame:
    """``(fingerprint, root)`` for each distinct ``fingerprint``: the smallest one it is linked to,
    over any number of links, itself included."""
    roots = connected_components(fingerprint_links(fingerprints, radius))
    return (fingerprints.select("fingerprint").distinct()
            .join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .select("fingerprint", F.coalesce("root", "fingerprint").alias("root")))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words_each: int = 3, radius: int = 2) -> DataFrame:
    """``(<id_col>, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id in the row's group. Rows with equal texts, null and empty
    texts among them, share a fingerprint and so a group; repeated rows are returned as often as
    they occur. A null id is never a component id unless the group has no other.
    """
    marked = stage(docs.select(F.col(id_col).alias("id"),
                               fingerprint(F.col(text_col), words_each).alias("fingerprint")),
                   "fingerprints")
    lowest = marked.groupBy("fingerprint").agg(F.min("id").alias("low"))
    groups = stage(fingerprint_groups(marked, radius).join(lowest, "fingerprint"), "groups")
    named = groups.groupBy("root").agg(F.min("low").alias("component_id"))
    named = groups.join(named, "root").select("fingerprint", "component_id")
    return (marked.join(named, "fingerprint", "left")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words_each: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the row with the smallest id.

    Copies are reduced to one row for each fingerprint before the rows are shuffled, so a text
    with very many copies doesn't gather in one task. Null ids come last.
    """
    order = F.struct(F.col(id_col).isNull(), F.col(id_col))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    unique = stage(docs.select(fingerprint(F.col(text_col), words_each).alias("fingerprint"),
                               order.alias("place"), row.alias("row"))
                   .groupBy("fingerprint")
                   .agg(F.min("place").alias("place"), F.min_by("row", "place").alias("row")),
                   "unique")
    groups = fingerprint_groups(unique, radius).join(unique.select("fingerprint", "place"),
                                                     "fingerprint")
    kept = groups.groupBy("root").agg(F.min_by("fingerprint", F.struct("place", "fingerprint"))
                                      .alias("fingerprint"))
    return unique.join(kept.select("fingerprint"), "fingerprint", "left_semi").select("row.*")
