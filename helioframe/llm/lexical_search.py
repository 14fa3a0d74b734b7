"""Ranked search for words, by reading posting lists in the order of their impact.

The documents that hold a term form its list, the ones whose score it raises most first. Lists are read
from the top, a piece at a time. What was read of a document is a lower bound of its score, and the next
values of the lists where it hasn't come up yet give an upper bound. Documents that can't reach the best
ones are dropped, and reading ends when the scores of all that are left are known.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tasks import slices, stage

#: Bytes that end a term become spaces, and A-Z lower case. Other scripts have bytes from 0x80 up.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
FIRST_READ = 16
QUERY_BYTES = 4_000_000

POSTINGS = "id long, n long, terms array<int>, counts array<int>"


def terms(text: str) -> list[bytes]:
    """The terms of a text in UTF-8: runs of ASCII letters and digits and of all other characters
    beyond ASCII, only A-Z in lower case."""
    return text.encode("utf-8").translate(TERM_BYTES).split()


def weight(documents: int, holding: int) -> int:
    """How much a term counts that ``holding`` of all ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(weights: np.ndarray, counts: np.ndarray, lengths: np.ndarray, documents: int,
            total: int) -> np.ndarray:
    """What a term adds to the score of documents of ``lengths`` terms that hold it ``counts`` times."""
    longer = 75 + 25 * lengths * documents // total
    return weights * (1_000_000_000 * counts // (1000 * counts + 12 * longer))


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, k: int,
                   floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """``(places, scores)`` of the ``k`` best documents with a score of ``floor`` or more and above 0.

    ``lists`` are pairs of places in ``ids`` and impacts, highest first. Each document occurs once in a
    list. Equal scores are ordered by id.
    """
    lower = np.zeros(len(ids), np.int64)
    unread = np.ones((len(lists), len(ids)), bool)
    alive = np.arange(len(ids))
    at, step = 0, FIRST_READ
    while True:
        for number, (places, values) in enumerate(lists):
            read = places[at:at + step]
            lower[read] += values[at:at + step]
            unread[number, read] = False
        at, step = at + step, 2 * step
        # Of what was not read, a list holds no higher value than its next one.
        following = np.array([values[at] if at < len(values) else 0 for _, values in lists], np.int64)
        room = following @ unread[:, alive]
        low = lower[alive]
        least = max(floor, 1)
        if len(alive) > k:
            least = max(least, np.partition(low, len(low) - k)[len(low) - k])
        reach = low + room >= least
        alive, room = alive[reach], room[reach]
        if not room.any():
            best = np.lexsort((ids[alive], -lower[alive]))[:k]
            return alive[best], lower[alive[best]]


def _postings(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``(id, n, terms, counts)`` of all documents with terms; listed are those of ``vocabulary``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch[1], 2_000_000):
                rows = []
                for text in texts:
                    found = terms(text)
                    held = Counter(map(vocabulary.get, found))
                    held.pop(None, None)
                    rows.append((len(found), list(held), list(held.values())))
                n, numbers, counts = zip(*rows)
                ids = batch[0].slice(at, len(texts))
                at += len(texts)
                part = pa.RecordBatch.from_arrays(
                    [ids, pa.array(n, pa.int64()), pa.array(numbers, pa.list_(pa.int32())),
                     pa.array(counts, pa.list_(pa.int32()))], names=["id", "n", "terms", "counts"])
                yield part.filter(pc.greater(part["n"], 0))

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(count, POSTINGS))


def _search(docs: DataFrame, items: list[tuple], k: int, id_col: str, text_col: str) -> DataFrame:
    """``(item, id, score)``: for every part of ``docs`` its best documents for each of ``items``."""
    queries = [(item, Counter(terms(text))) for item, text in items]
    vocabulary = {term: n for n, term in enumerate(sorted(set().union(*[q for _, q in queries])))}
    postings = stage(_postings(docs, vocabulary, id_col, text_col), "postings")
    documents, total = postings.agg(F.count("*"), F.sum("n")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, holding in (postings.select(F.explode("terms").alias("term"))
                          .groupBy("term").count().collect()):
        weights[term] = weight(documents, holding)
    asked = [(item, [(vocabulary[t], n) for t, n in q.items()]) for item, q in queries if q]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item, _ in asked}
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch["id"]))
            if not batch.num_rows:
                continue
            ids = batch["id"].to_numpy()
            sizes = batch["terms"].value_lengths().to_numpy()
            term, counts = (batch[c].flatten().to_numpy() for c in ("terms", "counts"))
            place = np.repeat(np.arange(len(ids)), sizes)
            values = impacts(weights[term], counts.astype(np.int64),
                             np.repeat(batch["n"].to_numpy(), sizes), documents, total)
            order = np.lexsort((-values, term))
            term, place, values = term[order], place[order], values[order]
            bounds = np.searchsorted(term, np.arange(len(weights) + 1))
            for item, query in asked:
                lists = [(place[bounds[t]:bounds[t + 1]], n * values[bounds[t]:bounds[t + 1]])
                         for t, n in query if bounds[t] < bounds[t + 1]]
                if not lists:
                    continue
                old_ids, old_scores = best[item]
                found, scores = best_documents(lists, ids, k,
                                               old_scores[-1] if len(old_ids) == k else 0)
                merged, scores = np.append(old_ids, ids[found]), np.append(old_scores, scores)
                first = np.lexsort((merged, -scores))[:k]
                best[item] = merged[first], scores[first]
        for item, (ids, scores) in best.items():
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()),
                                                  pa.array(ids), pa.array(scores)],
                                                 names=["item", "id", "score"])

    return postings.mapInArrow(search, "item long, id long, score long")


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id",
                  text_col: str = "text", query_id_col: str = "item_id", query_col: str = "text"
                  ) -> DataFrame:
    """``(<query_id_col>, rank, <id_col>, score)``: the ``k`` documents with the highest scores for each
    query, equal scores by id.

    A term of the query adds ``w * (10^9 tf // (1000 tf + 12 m))``: ``w`` falls with the number of
    documents that hold it, ``tf`` is its number in the document and ``m`` grows with the document's
    length. A term counts as often as the query holds it. Documents without a common term of some
    weight aren't listed, so null and empty texts never are. Rows with a null id take no part as
    queries; as documents they count, but aren't listed. Of queries with equal ids, the one with the
    smallest text counts. Repeated documents are all listed.

    Queries are handled in blocks of about ``QUERY_BYTES``, whose terms every task holds.
    """
    asked = (queries.filter(F.col(query_id_col).isNotNull())
             .groupBy(F.col(query_id_col).cast("long").alias("item")).agg(F.min(query_col).alias("text"))
             .filter("text is not null"))
    asked = stage(asked, "queries")
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    block = F.pmod(F.xxhash64("item"), F.lit(blocks))
    found = None
    for number in range(blocks):
        items = [tuple(row) for row in asked.filter(block == number).collect()]
        part = _search(docs, sorted(items), k, id_col, text_col)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select(F.col("item").alias(query_id_col), "rank", F.col("id").alias(id_col), "score"))
