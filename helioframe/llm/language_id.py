"""Language identification by sparse multinomial logistic regression.

Texts are TF-IDF vectors of character n-grams. Document frequencies cover all training texts; the
weights are learned from a bounded sample of them with the follow-the-regularised-leader rule and an
elastic-net penalty, which leaves most weights zero. A temperature, fitted on a part of the sample
kept aside, turns scores into calibrated probabilities.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from .tasks import record, sample_rows_of, slices, text_function

BUCKETS = 1 << 15
NGRAMS = 3
UNKNOWN = "und"
CHUNK_CHARS = 1_000_000


@functools.lru_cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool)


def ngram_counts(text: str) -> np.ndarray | None:
    """Hashed counts of all runs of 1 to ``NGRAMS`` characters; None if no letter occurs.

    Text is in lower case, and each run of other characters than letters is one space.
    """
    counts, found = np.zeros(BUCKETS, np.int64), False
    for at in range(0, len(text), CHUNK_CHARS):
        # Chunks overlap by one n-gram less a character, so that none is lost.
        chunk = text[max(0, at - NGRAMS + 1):at + CHUNK_CHARS].lower()
        points = np.frombuffer(f" {chunk} ".encode("utf-32-le"), np.uint32)
        letter = _letters()[points]
        found = found or letter.any()
        points = np.where(letter, points, np.uint32(32))[np.append(True, letter[1:] | letter[:-1])]
        grams = np.zeros(len(points), np.uint32)
        for n in range(NGRAMS):
            grams = (grams[:len(points) - n] + points[n:]) * np.uint32(0x9E3779B1)
            counts += np.bincount(grams >> np.uint32(32 - 15), minlength=BUCKETS)
    return counts if found else None


def features(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Indexes and values of a text's TF-IDF vector, of length one; None without letters."""
    counts = ngram_counts(text)
    if counts is None:
        return None
    at = np.flatnonzero(counts)
    values = np.log1p(counts[at]) * idf[at]
    return at, values / max(np.linalg.norm(values), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str) -> tuple[str, float]:
        """The most probable language and its probability; (``und``, 0) without letters."""
        vector = features(text, self.idf) if self.languages else None
        if vector is None:
            return UNKNOWN, 0.0
        at, values = vector
        chances = _softmax(values @ self.weights[at] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def ftrl(vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
         passes: int = 5, rate: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights of a multinomial regression, by follow-the-regularised-leader for each coordinate."""
    sums, squares = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def solve(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / rate + l2)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for k in order.permutation(len(vectors)):
            at, values = vectors[k]
            weights = solve(sums[at], squares[at])
            error = _softmax(values @ weights)
            error[labels[k]] -= 1
            gradient = values[:, None] * error
            grown = squares[at] + gradient ** 2
            sums[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * weights
            squares[at] = grown
    return solve(sums, squares).astype(np.float32)


def _document_frequencies(texts: DataFrame, text_col: str) -> np.ndarray:
    """In how many texts each n-gram occurs; the last entry is the number of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for part in slices(batch.column(0), CHUNK_CHARS):
                for text in part:
                    counts = ngram_counts(text)
                    if counts is not None:
                        total[:-1] += counts > 0
                        total[-1] += 1
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "n"])

    found = np.zeros(BUCKETS + 1, np.int64)
    rows = (texts.select(text_col).mapInArrow(count, "at long, n long")
            .groupBy("at").agg(F.sum("n").alias("n")))
    for row in rows.collect():  # at most one row for each bucket
        found[row["at"]] = row["n"]
    return found


def train(docs: DataFrame, text_col: str = "text", language_col: str = "lang",
          sample_rows: int = 2000, id_col: str = "doc_id") -> LanguageModel:
    """Learn from the rows of ``docs`` that have a language.

    About ``sample_rows`` texts train the weights, equally many of each language as far as there
    are, chosen by the hash of id and text; every row counts for the document frequencies. Without labelled rows
    the model knows no language.
    """
    labelled = docs.filter(F.col(language_col).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(language_col).count().collect()}
    languages = sorted(sizes)
    frequencies = _document_frequencies(labelled, text_col)
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1
    shares = F.create_map(*[F.lit(x) for name in languages for x in (
        name, min(1.0, sample_rows / len(languages) / sizes[name]))]) if languages else None
    if not languages:
        return LanguageModel([], idf, np.zeros((BUCKETS, 0), np.float32), 1.0)

    def vectorise():
        def work(texts: list[str]) -> list:
            vectors = [features(text, idf) for text in texts]
            return [(None, None) if v is None else (v[0].astype("<i4").tobytes(),
                                                    v[1].astype("<f4").tobytes()) for v in vectors]
        return work

    most = -(-2 * sample_rows // len(languages))
    sample = (sample_rows_of(labelled, language_col, F.element_at(shares, F.col(language_col)), most,
                             id_col, text_col)
              .select(language_col, text_function(vectorise, record(at="binary", values="binary"))(
                  text_col).alias("vector"))
              .filter("vector.at is not null").collect())
    # In a fixed order, whatever the tasks' order.
    sample.sort(key=lambda row: (row[0], row[1]["values"], row[1]["at"]))
    vectors = [(np.frombuffer(v["at"], "<i4"), np.frombuffer(v["values"], "<f4")) for _, v in sample]
    labels = np.array([languages.index(name) for name, _ in sample], int)
    aside = np.arange(len(vectors)) % 5 == 4
    weights = ftrl([v for v, out in zip(vectors, aside) if not out], labels[~aside], len(languages))
    scores = np.array([vectors[k][1] @ weights[vectors[k][0]] for k in np.flatnonzero(aside)])
    return LanguageModel(languages, idf.astype(np.float32), weights,
                         fit_temperature(scores, labels[aside]))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of ``scores`` under which ``labels`` are most probable; 1 without labels."""
    if not len(labels):
        return 1.0
    choices = np.geomspace(0.05, 20, 121)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
            for t in choices]
    return float(choices[int(np.argmin(loss))])


def language(text: Column, model: LanguageModel) -> Column:
    """``(lang_pred, score)`` of a text column; ``und`` and 0 for null and texts without letters."""
    def start():
        return lambda texts: [model.predict(text) for text in texts]
    return text_function(start, record(lang_pred="string", score="double"))(text)


def has_letters(text: Column) -> Column:
    """Whether a text column holds a letter of any script; false for null."""
    def start():
        return lambda texts: [any(map(str.isalpha, text)) for text in texts]
    return text_function(start, BooleanType())(text)
