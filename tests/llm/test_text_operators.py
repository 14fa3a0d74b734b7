"""Each text operator against a plain statement of its rules, on rows that the tests make up."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from helioframe.llm import (byte_bpe, language_id, packing, passage_quality, pii, repetition, simhash,
                            token_rollup)
from helioframe.llm.tasks import sample_rows_of

DOCS = "doc_id long, text string, fingerprint string, piece int, all_spans string"


def table(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "own", 7, "own") for i, t in enumerate(texts)], DOCS)


def mixed_texts(parts, n, most, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, most))) for _ in range(n)]


# Personal data. All addresses and numbers are made up for the tests.

def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits_of(match):
    return re.sub("[^0-9]", "", match)


STRICT = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits_of(m)) <= 19 and luhn(digits_of(m))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits_of(m)) <= 15)]


def strict_spans(text):
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in enumerate(STRICT)
            for m in re.finditer(pattern, text or "") if valid(m[0])]


@pytest.fixture(scope="module")
def span_model(spark):
    lines = (["mail: jo@mail.example.com"] * 30 + ["call +1 555 010 9999 now"] * 30
             + ["order 1234 5678 9012 3456"] * 30 + ["contact jo (at) example (dot) com"] * 10)
    return pii.train(table(spark, lines))


def test_strict_spans_equal_the_rules(spark, span_model):
    parts = ["1", "23", ".", "+", " ", "-", "@", "a.b", "x@y.z", "255.", "(", "4111111111111111",
             "4111 1111 1111 1111", "é", "😀", "\x01", "\n", "+1 (017) 555-7713", "1.2.3.4", "_", "--"]
    texts = [*mixed_texts(parts, 500, 25), None, "", "1 " * 20_000, "a@b" + ".c" * 20_000,
             "9" * 50_000, "a@b.c " * 3_000]
    found = pii.with_personal_data(table(spark, texts).select("doc_id", "text"), span_model).collect()
    for row in found:
        assert [tuple(s) for s in row.strict_spans] == strict_spans(row.text)
        assert {tuple(s) for s in row.strict_spans} <= {tuple(s) for s in row.all_spans}


def test_masking_keeps_the_rest(spark, span_model):
    texts = ["é write to jo@mail.example.com or 10.0.0.1!", "nothing", "", None]
    masked = pii.mask_personal_data(table(spark, texts), span_model)
    assert masked.columns == table(spark, texts).columns
    rows = masked.orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["é write to <EMAIL> or <IP>!", "nothing", "", None]
    assert {r.all_spans for r in rows} == {"own"}


def test_span_model_without_candidates_accepts_none(spark):
    model = pii.train(table(spark, ["plain words", None]))
    row = pii.with_personal_data(table(spark, ["order 1234567890123"]), model).first()
    assert row.all_spans == []
    assert pii.train(table(spark, ["x"]).limit(0)).weights == model.weights


def test_model_finds_what_strict_rules_miss(spark):
    """Trained on texts without such forms; addresses and numbers are made up."""
    rng = random.Random(6)
    usual = [f"see a{k}@mail.example.com or {rng.randrange(10**15, 10**16)} and more" for k in range(300)]
    model = pii.train(table(spark, usual))
    there = ["contact me: jo (at) example (dot) com", "phone: (020) 7946 0958", "Please call 01632 960123 today",
             "ann.lee [at] example.org wrote", "Telefon: 0228 555 0199"]
    absent = ["order 7946 0958 123", "it took 12 000 000 years", "ISBN 978-0-00-000000-2", "room 1204-1377",
              "look at (dot) com", "and 1234567890123456 too", "", "in 1914 1918 and 1939"]
    found = pii.with_personal_data(table(spark, there + absent).select("doc_id", "text"), model).orderBy("doc_id")
    assert [len(r.all_spans) for r in found.collect()] == [1] * len(there) + [0] * len(absent)
    assert all(not r.strict_spans for r in found.collect())


def test_personal_data_runs_without_python_functions(spark, span_model):
    plan = pii.with_personal_data(table(spark, ["x"]), span_model)._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


# SimHash

def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_fingerprints_equal_the_definition(spark):
    texts = [*mixed_texts(["Ab", "é", " ", "\n", "c ", "\x1c", "É "], 60, 40), None, "", "one two",
             "a b c d " * 30_000]
    rows = (table(spark, texts).select("text", simhash.fingerprint(F.col("text")).alias("f")).collect())
    assert all(r.f % 2**64 == plain_fingerprint(r.text) for r in rows)


def near_groups(values, radius):
    """Smallest position reachable from each value."""
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= radius and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_groups_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 8)
    rng = random.Random(3)
    values = [0, 2**64 - 1]
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 3, 8])):  # a chain of near copies
            values.append(value)
            value ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
    values += values[5:15]
    rows = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in values], "fingerprint long")
    root = {r.fingerprint % 2**64: r.root for r in simhash.fingerprint_groups(rows, 2).collect()}
    plain = near_groups(values, 2)
    pairs = {(root[v], plain[i]) for i, v in enumerate(values)}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_one_document_of_each_group_stays(spark):
    texts = ["a b c d", "other words here now", "A b\nc d", None, "", "a b c d"]
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(table(spark, texts)).collect()}
    assert groups == {0: 0, 1: 1, 2: 0, 3: 3, 4: 3, 5: 0}
    docs = table(spark, texts)
    kept = simhash.drop_near_duplicates(docs.union(docs).union(docs.withColumn("doc_id", F.lit(None))))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3]
    assert kept.columns == docs.columns
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


# Byte-level BPE

TOKEN_PARTS = ["a", "b", " ", "  ", "\n", "'s", "é", "1", "%", "\t", " " * 1200, "\n" * 1100 + " ",
               "\x1c", "word", "　", "_", "😀"]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    path = byte_bpe.tokenizer_file(byte_bpe.MULTILINGUAL_RANKS)
    whole = byte_bpe.load_encoding(path)
    texts = [*mixed_texts(TOKEN_PARTS, 80, 60), "word 1 " * 40_000, None, ""]
    rows = (table(spark, texts).select("text", byte_bpe.encode_column(F.col("text")).alias("ids"))
            .select("*", byte_bpe.decode_column(F.col("ids")).alias("back")).collect())
    for row in rows:
        assert row.ids == whole.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()
    digests = table(spark, texts).select("text", byte_bpe.round_trip_digests(F.col("text")).alias("d"))
    for row in digests.collect():
        ids = whole.encode_ordinary(row.text or "")
        assert tuple(row.d) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                                hashlib.sha256((row.text or "").encode()).hexdigest())


def test_long_runs_of_white_space_are_encoded():
    encoding = byte_bpe.load_encoding(byte_bpe.tokenizer_file(byte_bpe.MULTILINGUAL_RANKS))
    text = " " * 1_000_000 + "a"
    assert encoding.decode(byte_bpe.encode(encoding, text)) == text


def test_pieces_are_cut_only_where_ids_stay_the_same():
    encoding = byte_bpe.load_encoding(byte_bpe.tokenizer_file(packing.VOCABULARY))
    for text in mixed_texts(TOKEN_PARTS, 100, 60):
        pieces = list(byte_bpe.safe_pieces(text, 20))
        assert "".join(pieces) == text
        ids = [i for piece in pieces for i in encoding.encode_ordinary(piece)]
        assert ids == encoding.encode_ordinary(text)


# Token totals

def test_totals_follow_signed_batches(spark, tmp_path):
    store = str(tmp_path)
    kinds = "source string, lang string, tokenizer_version string, action string, n_tokens long, old_n_tokens long"

    def commit(name, *rows):
        return token_rollup.commit_batch(spark.createDataFrame(list(rows), kinds), store, name)

    def now():
        return {(r.source, r.lang): (r.documents, r.tokens) for r in token_rollup.totals(spark, store).collect()}

    assert now() == {}
    first = [("a", "en", "v1", "insert", 10, None), ("a", "en", "v1", "insert", 5, None),
             (None, "de", "v1", "insert", 3, None)]
    assert commit("one", *first) and not commit("one", *first)
    assert now() == {("a", "en"): (2, 15), (None, "de"): (1, 3)}
    assert commit("two", ("a", "en", "v1", "revise", 7, 10), (None, "de", "v1", "delete", 3, None),
                  ("a", "en", "v1", "unknown", 99, None))
    assert now() == {("a", "en"): (2, 12)}
    (tmp_path / "batch-three" / "stopped").mkdir(parents=True)  # an attempt without its marker
    assert now() == {("a", "en"): (2, 12)}
    with pytest.raises(ValueError):
        commit("../x", *first)


# Repetition

def plain_repetition(text, passage_words):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")

    def covered(k):
        runs = [tuple(words[i:i + k]) for i in range(len(words) - k + 1)]
        counts = Counter(runs)
        return {i + d for i, run in enumerate(runs) if counts[run] > 1 for d in range(k)}

    longest = 0
    while covered(longest + 1):
        longest += 1
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    size = sum(len(w.encode()) for w in words)
    inside = sum(len(words[i].encode()) for i in covered(passage_words))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered(3)), inside / size if size else 0.0, longest)


def test_repeats_equal_counting_all_runs(spark):
    texts = [*mixed_texts(["a", "b", "é ", " ", "\n", "c d ", "#", " a b a b ", "\x1c"], 300, 60), None, ""]
    rows = table(spark, texts).select("text", repetition.repetition(F.col("text"), 5).alias("r")).collect()
    for row in rows:
        assert tuple(row.r) == pytest.approx(plain_repetition(row.text, 5))


def test_repeat_lengths_equal_comparing_all_suffixes():
    rng = random.Random(7)
    for _ in range(60):
        unit = [rng.randrange(rng.choice([1, 2, 6])) for _ in range(rng.randrange(1, 60))]
        keys = (unit * rng.choice([1, 1, 4]))[:150]
        n = len(keys)
        expected = [max([0, *(next(x for x in range(n + 1) if max(i, j) + x == n or keys[i + x] != keys[j + x])
                              for j in range(n) if j != i)]) for i in range(n)]
        assert repetition.repeat_lengths(np.array(keys)).tolist() == expected


def test_verdict(spark):
    distinct = " ".join(f"w{i}" for i in range(300))
    texts = [distinct, "a few words", "same words again " * 50, distinct + " " + distinct, None]
    failed, kept = repetition.verdict(F.col("r"))
    rows = (table(spark, texts).select("doc_id", repetition.repetition(F.col("text")).alias("r"))
            .select(failed, kept).collect())
    assert [tuple(r) for r in rows] == [(False, True), (True, False), (True, False), (True, False), (True, False)]


# Classifiers

def test_language_of_held_out_texts(spark):
    alphabets = {"aa": "abcdefg", "bb": "efghijk", "cc": "жзийкл"}
    rng = random.Random(2)
    rows = [(k, " ".join("".join(rng.choices(letters, k=5)) for _ in range(12)), lang)
            for k in range(200) for lang, letters in alphabets.items()]
    rows += [(-1, None, "aa"), (-2, "", "aa"), (-3, "12 %", "aa"), (-4, "abc", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.filter("doc_id < 150"), sample_rows=300)
    found = docs.filter("doc_id >= 150").select("lang", language_id.language(F.col("text"), model).alias("p"))
    right = [r.lang == r.p.lang_pred for r in found.collect()]
    assert len(right) == 150 and np.mean(right) > 0.97
    odd = docs.filter("doc_id < 0 and lang is not null").select(language_id.language(F.col("text"), model))
    assert {tuple(r[0]) for r in odd.collect()} == {("und", 0.0)}
    assert language_id.train(docs.limit(0)).predict("abc") == ("und", 0.0)


def test_samples_take_copies_one_by_one(spark):
    rows = spark.range(20_000).selectExpr("id as doc_id", "'a copied text' as text", "if(id % 100 = 0, 'b', 'a') as lang")
    sizes = {}
    for share, most in ((0.1, 10_000), (1.0, 150)):
        sample = sample_rows_of(rows, "lang", F.lit(share), most, "doc_id", "text")
        sizes[most] = {r.lang: r["count"] for r in sample.groupBy("lang").count().collect()}
    assert 1700 < sizes[10_000]["a"] < 2300 and 5 < sizes[10_000]["b"] < 40
    assert sizes[150] == {"a": 150, "b": 150}


def test_gradient_of_the_passage_model():
    rng = np.random.default_rng(1)
    bags = [rng.normal(size=(n, passage_quality.FEATURES)) for n in (1, 3, 2)]
    model = passage_quality.fit(bags, np.array([1.0, 0, 1]), passes=1)
    rows, starts, labels = np.concatenate(bags), np.array([0, 1, 4]), np.array([1.0, 0, 1])

    def loss():
        score = model.forward(rows, starts)[0]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    gradient = model.gradient(rows, starts, labels)
    for name, part in zip(("encoder", "content", "gate", "attention", "output"), gradient):
        weights = getattr(model, name).reshape(-1)
        for at in (0, -1):
            old = weights[at]
            weights[at] = old + 1e-5
            above = loss()
            weights[at] = old - 1e-5
            below = loss()
            weights[at] = old
            assert part.reshape(-1)[at] == pytest.approx((above - below) / 2e-5, abs=1e-6)


def test_quality_of_held_out_texts(spark):
    rng = random.Random(4)

    def text(bad):
        good = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(rng.randint(20, 300)))
        return good + " " + " | ".join(["X%%%"] * 60) if bad else good

    rows = [(k, text(k % 4 == 0), int(k % 4 != 0)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = passage_quality.train(docs.filter("doc_id < 300"))
    scored = docs.select("*", passage_quality.quality(F.col("text"), model).alias("score"))
    assert np.mean([(r.score >= 0.5) == r.quality for r in scored.filter("doc_id >= 300").collect()]) > 0.95
    odd = table(spark, [None, "", "x" * 500_000]).select(passage_quality.quality(F.col("text"), model).alias("s"))
    assert all(0 <= r.s <= 1 for r in odd.collect())
    assert 0 <= passage_quality.train(docs.limit(0)).scores([passage_quality.passages("a b")])[0] <= 1


def test_all_passages_of_long_texts_train(spark, monkeypatch):
    text = " ".join(f"word{k}" for k in range(40_000))
    monkeypatch.setattr(passage_quality, "fit", lambda bags, labels: bags)
    docs = spark.createDataFrame([(1, text, 1)], "doc_id long, text string, quality int")
    bag, = passage_quality.train(docs)
    assert len(bag) > 500 and np.array_equal(bag, passage_quality.passages(text))


# Packing

def test_packed_pieces_restore_every_document(spark):
    rng = random.Random(5)
    texts = [*(" ".join("word" for _ in range(rng.randint(0, 150))) for _ in range(150)),
             None, "", "a <|endoftext|> b", "long text " * 2000]
    docs = table(spark, texts)
    rows = packing.pack_documents(docs, capacity=100).collect()
    tokenizer = Tokenizer.from_file(byte_bpe.tokenizer_file(packing.VOCABULARY))
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    pieces, sequences = {}, {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append(row)
    for doc_id, own in pieces.items():
        own.sort(key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert all(r.length == 100 for r in own[1:])
        at = 0
        for row in own:
            part = np.array(ids[doc_id][at:at + row.length], "<u4").tobytes()
            assert row.start == at and row.ids_crc32 == zlib.crc32(part)
            at += row.length
        assert at == len(ids[doc_id])
    assert pieces.keys() == ids.keys()
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= 100
    assert len(sequences) <= -(-sum(map(len, ids.values())) // 100) + 2
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_packing_keeps_other_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 5, 6, 7, 8)],
                                 "doc_id long, text string, task int, nth int, before int, place int")
    row = packing.pack_documents(docs).first()
    assert (row.doc_id, row.task, row.nth, row.before, row.place) == (1, 5, 6, 7, 8) and row.offset == 0


def test_two_documents_replace_the_smallest():
    counts = np.zeros(11, int)
    counts[[6, 3, 2]] = [1, 1, 2]
    assert sorted(packing._fill(counts, 10)) == [2, 2, 6]


def test_quality_hears_the_order_of_words(spark):
    """Good texts follow a made-up grammar; bad ones hold the same words in any order."""
    rng = random.Random(11)
    words = [f"{a}{b}" for a in ("ka", "mi", "tor", "le", "su") for b in ("ra", "nd", "vo", "pe", "x")]
    after = {w: rng.sample(words, 2) for w in words}

    def told():
        text = [rng.choice(words)]
        while len(text) < 90:
            text.append(rng.choice(after[text[-1]]))
        return text

    rows = []
    for k in range(0, 900, 2):
        text = told()
        rows += [(k, " ".join(text), 1), (k + 1, " ".join(rng.sample(text, len(text))), 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = passage_quality.train(docs.filter("doc_id < 700"), sample_rows=1000)
    found = dict(docs.filter("doc_id >= 700").select("doc_id", passage_quality.quality(F.col("text"), model)).collect())
    assert np.mean([found[k] > found[k + 1] for k in range(700, 900, 2)]) > 0.95
