"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps, in the columns of
``documents``; the last returns the places of their tokens in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.llm import language_id, packing, pii, repetition, simhash
from helioframe.llm.tasks import stage
from helioframe.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a language: null, empty and letterless texts.

    If no document names its language there is nothing to learn from, and all texts with letters stay.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.filter(language_id.has_letters(F.col("text")))
    found = language_id.language(F.col("text"), model)
    return docs.filter(found["lang_pred"] != language_id.UNKNOWN)


def keep_unrepetitive(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are very short or consist largely of repeats, null and empty texts among them."""
    _, kept = repetition.verdict(F.col("repetition of text"))
    return (docs.withColumn("repetition of text", repetition.repetition(F.col("text")))
            .filter(kept).drop("repetition of text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id, null ids last.

    Null texts and texts without words form one group.
    """
    return simhash.drop_near_duplicates(docs, words_each=3, radius=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind and count the characters again. Null texts stay null, with a null
    count. No document is dropped."""
    masked = pii.mask_personal_data(docs, pii.train(docs))
    return masked.withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048. A null or empty text is its end token alone."""
    return packing.pack_documents(docs.select("doc_id", "text"))


STAGES = [
    ("language", keep_known_languages),
    ("repetition", keep_unrepetitive),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next reads it."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, work in STAGES[:-1]:
        docs = stage(work(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
