"""The operators applied to whole tables: each job is a function of ``(spark, root)``."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from . import (byte_bpe, language_id, lexical_search, packing, page_text, passage_quality, pii,
               repetition, simhash, text_index, vector_codes, vector_search)
from .tasks import stage


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _fold(doc_id: str, folds: int, chosen: int) -> Column:
    """Whether a row is in the held-out fold: by the checksum of its id, false for a null one."""
    checksum = F.crc32(F.col(doc_id).cast("string").cast("binary"))
    return F.coalesce(checksum % folds == chosen, F.lit(False))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and digests of the personal data in every document."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = pii.with_personal_data(docs, pii.train(docs))
    kinds = F.array(*map(F.lit, pii.KINDS))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", kinds[s["kind"]], s["start"], s["end"])), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("strict_spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [number(k).alias(f"n_{kind}") for k, kind in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("strict_spans"), 256).alias("base_sha256"),
                        listed("all_spans").alias("spans"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, root, "documents"), words_each=3, radius=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    found = byte_bpe.round_trip_digests(F.col("text")).alias("found")
    return _table(spark, root, "documents").select("doc_id", found).select("doc_id", "found.*")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from training."""
    docs = _table(spark, root, "documents")
    held_out = _fold("doc_id", 4, 2)
    model = language_id.train(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        language_id.language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    texts = page_text.main_text(_table(spark, root, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from training."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = _fold("doc_id", 5, 0)
    labels = _table(spark, root, "labels").select("doc_id", "quality")
    model = passage_quality.train(docs.filter(~held_out).join(labels, "doc_id"))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        passage_quality.quality(F.col("text"), model).alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0)))


def repetition_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word counts, repeats and the verdict on every document."""
    found = _table(spark, root, "documents").select(
        "doc_id", repetition.repetition(F.col("text")).alias("found"))
    failed, kept = repetition.verdict(F.col("found"))
    return found.select("doc_id", "found.*", failed.alias("base_failed"), kept.alias("kept"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return vector_search.top_k(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2048."""
    return packing.pack_documents(_table(spark, root, "documents").select("doc_id", "text"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every embedding, the error of its label, and a digest of the codebooks."""
    vectors = _table(spark, root, "embeddings").select("vec_id", "label", "embedding")
    found, books = vector_codes.compress(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    # Of a written table the size is known, so a small one is sent to all tasks and the rows stay put.
    totals = stage(found.groupBy(F.col("label").alias("of_label"))
                   .agg(F.sum("error").alias("label_error")), "label-errors")
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return (found.join(totals, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", code.alias("code"), "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of every document, and whether the document is the one to keep."""
    return text_index.duplicate_groups(_table(spark, root, "documents"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return lexical_search.top_documents(_table(spark, root, "documents"),
                                        _table(spark, root, "benchmark"))
