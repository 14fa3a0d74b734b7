"""Document quality by attention over passages.

A document is a bag of passages, and only the document is labelled. Every passage is encoded, from its
characters and from its words and pairs of neighbouring words; gated
attention learns from the labels how much each passage counts; the weighted mean of the encodings
gives the score. One bad passage in a long text can so decide, and filler around it doesn't dilute it.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from .tasks import sample_rows_of, text_function

PASSAGE_BYTES = 600
HIDDEN = 12

#: Classes of bytes whose shares describe a passage; bytes of other scripts are letters.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "space": b" \t\n\v\f\r",
    "stop": b".,;:?'\"()-", "bang": b"!", "bar": b"|", "mark": b"#*$%&<>@=+/\\[]{}^~_`",
}
CLASS_OF = np.zeros(256, np.int64)
for _number, _bytes in enumerate(CLASSES.values(), 1):
    CLASS_OF[list(_bytes)] = _number
SHAPES = len(CLASSES) + 5
#: Words and pairs of words are counted under so many numbers.
WORD_BUCKETS = 512
FEATURES = SHAPES + WORD_BUCKETS
#: The share of the weights of words that each training step takes away, so only those that help stay.
DECAY = 0.02


def passages(text: str) -> np.ndarray:
    """One row of features for each passage: at most about ``PASSAGE_BYTES`` bytes of whole words.

    Shares of byte classes, of distinct words and of words equal to the one before, the mean length
    of words, the passage's length, and one constant; then how often words and pairs of neighbouring words
    occur, under ``WORD_BUCKETS`` hash values. A text without words is one passage of zeros.
    """
    raw = text.encode("utf-8")
    words = raw.split()
    if not words:
        return np.zeros((1, FEATURES), np.float32)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    of_word = (np.cumsum(sizes + 1) - sizes - 1) // PASSAGE_BYTES
    _, first, of_word, n = np.unique(of_word, return_index=True, return_inverse=True,
                                     return_counts=True)
    data = np.frombuffer(b" ".join(words), np.uint8)
    of_byte = np.repeat(of_word, sizes + 1)[:len(data)]
    kinds = len(CLASSES) + 1
    shares = np.bincount(of_byte * kinds + CLASS_OF[data], minlength=len(n) * kinds)
    length = np.bincount(of_byte, minlength=len(n))
    bounds = [*first.tolist(), len(words)]
    distinct = np.array([len(set(words[a:b])) for a, b in zip(bounds, bounds[1:])])
    again = np.fromiter((a == b for a, b in zip(words[1:], words)), np.float64, len(words) - 1)
    known: dict[bytes, int] = {}
    for word in set(words):
        known[word] = zlib.crc32(word.lower())
    ids = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    pairs = (ids[:-1] * 1_000_003 + ids[1:]) % 2_147_483_647
    places = np.concatenate([of_word * WORD_BUCKETS + ids % WORD_BUCKETS,
                             of_word[1:] * WORD_BUCKETS + pairs % WORD_BUCKETS])
    counts = np.bincount(places, minlength=len(n) * WORD_BUCKETS).reshape(-1, WORD_BUCKETS).astype(np.float32)
    return np.column_stack([
        shares.reshape(-1, kinds)[:, 1:] / length[:, None], distinct / n,
        np.bincount(of_word[1:], again, len(n)) / n, length / n / 10,
        np.log1p(length) / 6, np.ones(len(n)),
        counts / np.sqrt(n)[:, None]]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class PassageModel:
    """Weights of the encoder, the attention (content and gate), and the final layer."""
    encoder: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> tuple:
        """Scores of the bags of ``rows`` that begin at ``starts``, and what led to them."""
        sizes = np.diff(np.append(starts, len(rows)))
        encoded = np.tanh(rows @ self.encoder)
        content, gate = np.tanh(encoded @ self.content), _sigmoid(encoded @ self.gate)
        energy = (content * gate) @ self.attention
        power = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), sizes))
        weight = power / np.repeat(np.add.reduceat(power, starts), sizes)
        bags = np.add.reduceat(weight[:, None] * encoded, starts, axis=0)
        scores = _sigmoid(bags @ self.output[:-1] + self.output[-1])
        return scores, bags, weight, content, gate, encoded, sizes

    def gradient(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross entropy, in the order of the fields."""
        scores, bags, weight, content, gate, encoded, sizes = self.forward(rows, starts)
        error = (scores - labels) / len(labels)
        on_bag = np.repeat(error[:, None] * self.output[:-1], sizes, axis=0)
        gain = (on_bag * encoded).sum(axis=1)
        mean = np.repeat(np.add.reduceat(weight * gain, starts), sizes)
        on_energy = weight * (gain - mean)
        on_content = on_energy[:, None] * self.attention * gate * (1 - content ** 2)
        on_gate = on_energy[:, None] * self.attention * content * gate * (1 - gate)
        on_encoded = (weight[:, None] * on_bag + on_content @ self.content.T
                      + on_gate @ self.gate.T) * (1 - encoded ** 2)
        return [rows.T @ on_encoded, encoded.T @ on_content, encoded.T @ on_gate,
                (content * gate).T @ on_energy, np.append(bags.T @ error, error.sum())]

    def scores(self, bags: list[np.ndarray]) -> np.ndarray:
        """Scores of bags given as arrays of passages."""
        starts = np.cumsum([0, *map(len, bags[:-1])])
        return self.forward(np.concatenate(bags), starts)[0]


def fit(bags: list[np.ndarray], labels: np.ndarray, passes: int = 40, batch: int = 64,
        rate: float = 0.01) -> PassageModel:
    """Train on bags of passages with labels 0 and 1, by Adam from a fixed start."""
    random = np.random.default_rng(0)
    shapes = [(FEATURES, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN,), (HIDDEN + 1,)]
    weights = [random.normal(0, 0.4, shape) for shape in shapes]
    weights[0][SHAPES:] = 0.0
    mean, spread = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
    step = 0
    for _ in range(passes):
        order = random.permutation(len(bags))
        for at in range(0, len(bags), batch):
            chosen = order[at:at + batch]
            starts = np.cumsum([0, *[len(bags[k]) for k in chosen[:-1]]])
            rows = np.concatenate([bags[k] for k in chosen])
            step += 1
            for k, g in enumerate(PassageModel(*weights).gradient(rows, starts, labels[chosen])):
                mean[k] += 0.1 * (g - mean[k])
                spread[k] += 0.001 * (g ** 2 - spread[k])
                weights[k] -= rate * mean[k] / (1 - 0.9 ** step) / (
                    np.sqrt(spread[k] / (1 - 0.999 ** step)) + 1e-8)
            weights[0][SHAPES:] *= 1 - DECAY
    return PassageModel(*weights)


def train(docs: DataFrame, text_col: str = "text", label_col: str = "quality",
          sample_rows: int = 4000, id_col: str = "doc_id") -> PassageModel:
    """Learn from rows of ``docs`` whose label is 0 or 1.

    About ``sample_rows`` of them, chosen by the hash of id and text, are used with all their
    passages; other rows don't train.
    Without labels every score is about one half.
    """
    labelled = docs.filter(F.col(label_col).isin(0, 1))
    share = min(1.0, sample_rows / max(labelled.count(), 1))

    def describe():
        return lambda texts: [passages(text).astype("<f4").tobytes() for text in texts]

    rows = (sample_rows_of(labelled, label_col, F.lit(share), 2 * sample_rows, id_col, text_col)
            .select(F.col(label_col).cast("int"),
                    text_function(describe, BinaryType())(text_col))
            .collect())
    rows.sort()  # in a fixed order, whatever the tasks' order
    return fit([np.frombuffer(bag, "<f4").reshape(-1, FEATURES) for _, bag in rows],
               np.array([label for label, _ in rows], np.float64))


def quality(text: Column, model: PassageModel) -> Column:
    """Probability that a text has label 1; null and empty texts are scored like any other."""
    def start():
        return lambda texts: model.scores([passages(text) for text in texts]).tolist()
    return text_function(start, DoubleType())(text)
