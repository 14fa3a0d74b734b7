"""Vector codes, exact duplicates and ranked search against plain statements of their rules."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from helioframe.llm import lexical_search, queries, text_index, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int"
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, scratch, **tables):
    """A folder holding the given tables of (rows, schema)."""
    root = f"{scratch}/{random.getrandbits(64)}"
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codes and codebooks with a full comparison in every round."""
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v, _ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts if kept else 0
    pieces = {p: [v[p * width:(p + 1) * width] for _, v in kept] for p in range(parts)}
    books = {p: pieces[p][:entries] for p in range(parts)}

    def near(p):
        return [min((sum((a - b) ** 2 for a, b in zip(x, e)), n) for n, e in enumerate(books[p]))
                for x in pieces[p]]

    for _ in range(rounds):
        for p in range(parts):
            groups = defaultdict(list)
            for x, (_, n) in zip(pieces[p], near(p)):
                groups[n].append(x)
            books[p] = [[sum(c) // len(groups[n]) for c in zip(*groups[n])] if groups[n] else e
                        for n, e in enumerate(books[p])]
    found = list(zip(*[near(p) for p in range(parts)]))
    text = ",".join(str(x) for p in range(parts) for e in books[p] for x in e)
    return ({i: ("".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f))
             for (i, _), f in zip(kept, found)}, hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("n", [0, 5, 400])
def test_codes_equal_full_rescans(spark, scratch, n):
    rng = np.random.default_rng(n)
    centres = rng.normal(0, 0.3, (12, 16))
    rows = [(i * 3, (centres[i % 12] + rng.normal(0, 0.05, 16)).astype("f4").tolist(), i % 4 or None)
            for i in range(n)]
    rows += [(7, None, 1), (8, [None] * 16, 1), (10, [float("nan")] * 16, 2),
             (11, [float("-inf")] + [0.0] * 15, None)]
    rows += [(5001, rows[0][1], 2)] if n else []
    root = write(spark, scratch, embeddings=(rows, VECTORS))
    found = queries.compressed_vectors(spark, root).collect()
    expected, digest = plain_codes(rows)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found} == expected
    assert len(found) == len(expected)
    labels = {i: label for i, _, label in rows}
    totals = Counter()
    for i, (_, error) in expected.items():
        totals[labels[i]] += error
    assert all(r["label_error"] == totals[labels[r["vec_id"]]] for r in found)
    assert all(r["codebooks_sha256"] == digest for r in found)


def test_settled_parts_see_moved_entries_only():
    rng = np.random.default_rng(5)
    part, old = rng.integers(-9, 9, (300, 2)), rng.integers(-9, 9, (8, 2))
    new = old.copy()
    new[[2, 5]] += 3
    codes, distances = vector_codes.nearest(part, old)
    found = vector_codes.reassign(part, new, (new != old).any(axis=1), codes, distances)
    for a, b in zip(found, vector_codes.nearest(part, new)):
        assert (a == b).all()


def test_large_components_and_unequal_lengths(spark):
    big = spark.createDataFrame([(1, [1e13, 0.0]), (2, [-1e13, 0.0])], "vec_id long, embedding array<double>")
    found, books = vector_codes.compress(big, parts=2)
    assert found.agg({"error": "sum"}).first()[0] == 0
    assert books[0].ravel().tolist() == [4096 * 10 ** 13, -4096 * 10 ** 13]
    with pytest.raises(ValueError):
        vector_codes.compress(big.union(spark.sql("select 3L, array(1D)")), parts=2)


ODD_TEXTS = [None, "", " ", "\t\n", "a b", "a  b", " a b", "a b ", "a b", "A b", "a b", "\x0ba\rb", "x",
             "é " * 4000, "é\n" * 4000, "word " * 100_000]


def test_exact_duplicates(spark, scratch):
    texts = ODD_TEXTS + ["copy of a line"] * 300 + [f"text {i % 90}" for i in range(200)]
    random.Random(3).shuffle(texts)
    rows = [(i, t, "xx", None, 1) for i, t in enumerate(texts, 5)]
    root = write(spark, scratch, documents=(rows, DOCS))
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    expected = {(i, ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest())
                for t, ids in groups.items() for i in ids}
    found = queries.exact_duplicates(spark, root).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(rows)


def test_one_of_repeated_rows_and_null_ids_is_kept(spark):
    docs = spark.createDataFrame([(2, "a", 1), (2, "a", 2), (None, "a", 3), (None, "b", 4), (None, "b", 5)],
                                 "doc_id long, text string, heap int")
    found = text_index.duplicate_groups(docs, bucket_bytes=1).collect()
    assert Counter((r["keep_id"], r["group_size"], r["kept"]) for r in found) == {
        (2, 3, True): 1, (2, 3, False): 2, (None, 2, True): 1, (None, 2, False): 1}
    assert text_index.duplicate_groups(docs.filter("false")).count() == 0


def test_large_buckets_lose_no_text(spark):
    docs = spark.range(45_000).selectExpr("id doc_id", "cast(id % 30000 as string) text").repartition(1)
    found = text_index.duplicate_groups(docs)
    assert found.count() == 45_000
    assert found.filter("kept").count() == 30_000
    assert found.filter("keep_id = doc_id % 30000").count() == 45_000


def test_texts_with_equal_keys_are_chained():
    pack = text_index.zstandard.ZstdCompressor().compress
    heaps = [(1, pack(b"a"), 10, 4, 2), (1, pack(b"b"), 11, 3, 1), (1, pack(b"a"), 12, 1, 5),
             (2, pack(b"a"), 13, 9, 1)]
    assert sorted(text_index.chain_heaps(iter(heaps))) == [
        (10, 12, 1, 7), (11, 11, 3, 1), (12, 12, 1, 7), (13, 13, 9, 1)]


def test_directory_doubles_until_buckets_fit():
    assert text_index.directory(np.array([1, 1, 1, 1]), 9).tolist() == [0, 0, 0, 0]
    assert text_index.directory(np.array([5, 5, 1, 1]), 9).tolist() == [2, 2, 1, 1]
    assert text_index.directory(np.array([50, 0, 0, 0, 1, 1, 1, 1]), 9).tolist() == [3, 3, 2, 2, 1, 1, 1, 1]


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_search(docs, items, k=20):
    """All scores of all documents, computed term by term."""
    def split(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]

    held = [(i, Counter(split(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    size, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 100 - 25 + 25 * sum(c.values()) * size // total
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in split(text) if c[t])
            if score > 0:
                scores.append((-score, i))
        rows += [(item, n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return rows


def test_ranked_documents(spark, scratch):
    rng = random.Random(8)
    words = [f"w{n}" for n in range(60)] + ["Über", "über", "ÄB", "x_y", "naïve", "日本", "a b"]
    texts = [" ".join(rng.choices(words, [1 / (n + 1) for n in range(len(words))], k=rng.randint(0, 40)))
             for _ in range(700)]
    texts += ["w3 W3 w3"] * 60 + [None, "", "--- \x7f", "w1 " * 50_000]
    docs = list(enumerate(texts, 100))
    items = [(n, " ".join(rng.choices(words, k=n))) for n in range(12)] + [(50, None), (51, "unseen"),
                                                                          (52, "w3"), (53, "w3, w3! w9")]
    root = write(spark, scratch, documents=([(i, t, None, None, 0) for i, t in docs], DOCS),
                 benchmark=(items, "item_id long, text string"))
    found = queries.ranked_documents(spark, root).collect()
    assert sorted(map(tuple, found)) == sorted(plain_search(docs, items))


def test_search_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 1), (1, "a b", 1), (None, "a", 2), (3, "c", 3)],
                                 "doc_id long, text string, score int")
    asked = spark.createDataFrame([(9, "B"), (9, "b c"), (None, "a"), (4, "a")], "item_id long, text string")
    found = lexical_search.top_documents(docs, asked)
    assert sorted((r["item_id"], r["rank"], r["doc_id"]) for r in found.collect()) == [
        (4, 1, 1), (4, 2, 1), (9, 1, 1), (9, 2, 1)]
    assert lexical_search.top_documents(docs.filter("false"), asked).count() == 0
    assert lexical_search.top_documents(docs, asked.filter("false")).count() == 0
