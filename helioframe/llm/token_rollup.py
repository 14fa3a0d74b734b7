"""Token totals by source, language and tokenizer version, kept current by signed deltas.

A batch of changes is reduced to what it adds to each total and is stored under the batch's name.
Totals are sums over the stored batches, so their order doesn't matter and nothing is recounted. A
batch counts once however often it is committed: a job that stopped can simply run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from .byte_bpe import MULTILINGUAL_RANKS, encode, load_encoding, tokenizer_file
from .tasks import record, text_function

GROUP = ("source", "lang", "tokenizer_version")
SCHEMA = record(source="string", lang="string", tokenizer_version="string", documents="long",
                tokens="long")


def token_count(text: Column, ranks_path: str | None = None) -> Column:
    """Number of tokens of a text column; zero for null and empty texts."""
    def start():
        encoding = load_encoding(ranks_path or tokenizer_file(MULTILINGUAL_RANKS))
        return lambda texts: [len(encode(encoding, text)) for text in texts]
    return text_function(start, LongType())(text)


def signed_totals(changes: DataFrame) -> DataFrame:
    """What ``changes`` add to the totals of each group.

    Each change has the columns of ``GROUP``, ``action`` and ``n_tokens``: an ``insert`` adds a
    document and its tokens, a ``delete`` takes them away, and a ``revise`` replaces
    ``old_n_tokens`` by ``n_tokens``. A document that moves to another group is a delete and an
    insert. A null group value is a value of its own, a null count is zero, and other actions change
    nothing. Sums are combined before the shuffle, so a group may hold most of the rows.
    """
    new = F.coalesce("n_tokens", F.lit(0))
    old = F.coalesce("old_n_tokens", F.lit(0)) if "old_n_tokens" in changes.columns else F.lit(0)
    action = F.col("action")
    documents = F.when(action == "insert", 1).when(action == "delete", -1).otherwise(0)
    tokens = (F.when(action == "insert", new).when(action == "delete", -new)
              .when(action == "revise", new - old).otherwise(0))
    return changes.groupBy(*GROUP).agg(F.sum(documents).cast("long").alias("documents"),
                                       F.sum(tokens).cast("long").alias("tokens"))


def _committed(spark: SparkSession, store: str, batch: str = "*") -> dict[str, str]:
    """Folder of each complete batch in ``store``. Attempts that stopped have no success marker."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/batch-{batch}/*/_SUCCESS")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    folders: dict[str, str] = {}
    for file in sorted(str(f.getPath().getParent()) for f in files or ()):
        folders.setdefault(file.split("/")[-2], file)
    return folders


def commit_batch(changes: DataFrame, store: str, batch: str) -> bool:
    """Add ``changes`` to the totals in ``store`` as ``batch``; False if it was there already.

    ``batch`` is a name of letters, digits, ``-`` and ``_``. Every attempt writes to a folder of its
    own, and of several complete ones only the first counts.
    """
    if not batch.replace("-", "").replace("_", "").isalnum():
        raise ValueError(f"not a batch name: {batch!r}")
    if _committed(changes.sparkSession, store, batch):
        return False
    signed_totals(changes).write.parquet(f"{store}/batch-{batch}/{uuid.uuid4().hex}")
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Current totals of each group that has documents or tokens; empty for a new store."""
    folders = list(_committed(spark, store).values())
    stored = (spark.read.schema(SCHEMA).parquet(*folders) if folders
              else spark.createDataFrame([], SCHEMA))
    return (stored.groupBy(*GROUP).agg(F.sum("documents").alias("documents"),
                                       F.sum("tokens").alias("tokens"))
            .filter("documents <> 0 or tokens <> 0"))
