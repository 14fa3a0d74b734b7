"""Stages of the corpus pipeline, on rows that the tests make up."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    return spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in enumerate(texts)], DOCS)


def prose(seed, words=80):
    """Made-up text without repeats."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijkl", k=rng.randint(3, 9))) for _ in range(words))


def ids(df):
    return sorted(r.doc_id for r in df.collect())


def test_repetitive_and_short_documents_go(spark):
    docs = documents(spark, [prose(1), "too short", "again and again " * 60, None, "", prose(2)])
    kept = corpus_pipeline.keep_unrepetitive(spark, docs, "")
    assert kept.columns == docs.columns and ids(kept) == [0, 5]


def test_one_near_duplicate_stays(spark):
    copy = prose(3, 400)
    docs = documents(spark, [prose(4), copy, copy, copy.replace(" ", "  "), None, "", prose(5)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and ids(kept) == [0, 1, 4, 6]


def test_personal_data_is_masked_and_counted(spark):
    """The address is made up."""
    docs = documents(spark, ["mail jo@example.org now", None, "", "plain"])
    rows = corpus_pipeline.mask_personal_data(spark, docs, "").orderBy("doc_id").collect()
    assert [(r.text, r.n_chars) for r in rows] == [("mail <EMAIL> now", 16), (None, None), ("", 0), ("plain", 5)]


def test_whole_pipeline(spark, tmp_path):
    copy = prose(6, 300)
    texts = [prose(k + 10, 120) for k in range(40)] + [copy] * 5 + [None, "", "12 % 5", "short"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == set(range(41))
    used = {}
    for r in rows:
        used[r.sequence_id] = used.get(r.sequence_id, 0) + r.length
    # No five of these texts fit into a sequence.
    assert max(used.values()) <= 2048 and len(used) == 11


def test_texts_with_letters_stay_whether_or_not_languages_are_given(spark):
    texts = ["plain words", "слова", None, "", "12 %"]
    for lang in (None, "en"):
        docs = spark.createDataFrame([(k, text, lang) for k, text in enumerate(texts)],
                                     "doc_id long, text string, lang string")
        kept = corpus_pipeline.keep_known_languages(spark, docs, "")
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == [0, 1]
