"""Partitioned tables that change as a whole.

New partitions are written to a folder of their own, and a manifest then names the folder that
holds each partition. The newest complete manifest is the table. A writer that stops at any moment
leaves the table as it was, and doing the same change again gives the same table. Of two writers that
change the same version at once, neither loses its change unnoticed: at least one of them fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .sinks import _fs_path

RUN = "_run"


class VersionedTable:
    """A table below ``path`` with one folder for each value of ``partition_col``.

    Partitions that this object wrote and that were replaced since are removed once ``keep`` newer
    versions exist, so a stream doesn't add files for ever. Tables read before that must be used by then.
    """

    def __init__(self, path: str, partition_col: str, keep: int = 3):
        self.path = path
        self.partition_col = partition_col
        self.keep = keep
        self._written: set[tuple[str, str]] = set()
        self._versions: list[set[tuple[str, str]]] = []

    def _glob(self, spark: SparkSession, pattern: str) -> list[str]:
        fs, hpath = _fs_path(spark, f"{self.path}/{pattern}")
        return sorted(str(f.getPath()) for f in fs.globStatus(hpath) or ())

    def _manifest(self, spark: SparkSession) -> tuple[int, str | None]:
        """Number and folder of the newest complete manifest; (0, None) for a new table."""
        done = self._glob(spark, "manifests/*/_SUCCESS")
        if not done:
            return 0, None
        folder = done[-1].rsplit("/", 1)[0]
        return int(folder.rsplit("/", 1)[1].split("-")[0]), folder

    def exists(self, spark: SparkSession) -> bool:
        return self._manifest(spark)[1] is not None

    def _partitions(self, spark: SparkSession) -> tuple[dict[str, str], str | None]:
        """Run that wrote each partition folder, and the table's schema. One short row for each
        partition, a day or a month, so the driver can hold them."""
        _, folder = self._manifest(spark)
        rows = spark.read.parquet(folder).collect() if folder else []
        schema = next((r["schema"] for r in rows), None)
        return {r["partition"]: r["run"] for r in rows if r["partition"]}, schema

    def values(self, spark: SparkSession) -> list[str]:
        """Values of ``partition_col`` that have rows, as in the names of their folders."""
        return [p.split("=", 1)[1] for p in self._partitions(spark)[0]]

    def write(self, rows: DataFrame, replaced: DataFrame | Iterable[str] | None = None) -> None:
        """Publish ``rows``. They replace the whole table, or only the partitions whose values are
        in ``replaced``, a table of ``partition_col`` or a list; of these, those without rows disappear."""
        spark = rows.sparkSession
        number, _ = self._manifest(spark)
        run = uuid.uuid4().hex
        target = f"{self.path}/data/{RUN}={run}"
        if replaced is None:
            kept = {}
        else:
            if isinstance(replaced, DataFrame):
                column = replaced[self.partition_col].cast("string")
                replaced = [r[0] for r in replaced.select(column).distinct().collect()]
            gone = {f"{self.partition_col}={value}" for value in replaced}
            kept = {p: r for p, r in self._partitions(spark)[0].items() if p not in gone}
        # Else every task writes a file into every partition.
        rows.hint("rebalance", self.partition_col).write.partitionBy(self.partition_col).parquet(target)
        new = {p.rsplit("/", 1)[1]: run for p in
               self._glob(spark, f"data/{RUN}={run}/{self.partition_col}=*")}
        schema = rows.schema.json()
        parts = {**kept, **new}
        entries = [(p, r, schema) for p, r in parts.items()] or [("", "", schema)]
        name = f"{number + 1:010d}"
        (spark.createDataFrame(entries, "partition string, run string, schema string").coalesce(1)
         .write.parquet(f"{self.path}/manifests/{name}-{run}"))
        if len(self._glob(spark, f"manifests/{name}-*/_SUCCESS")) > 1:
            self._remove(spark, f"manifests/{name}-{run}")
            raise RuntimeError(f"another writer changed the table {self.path} at the same time")
        self._written |= set(new.items())
        self._versions = [*self._versions, set(parts.items())][-self.keep:]
        self._drop_replaced(spark)

    def _remove(self, spark: SparkSession, name: str) -> None:
        fs, hpath = _fs_path(spark, f"{self.path}/{name}")
        fs.delete(hpath, True)

    def _drop_replaced(self, spark: SparkSession) -> None:
        """Remove partitions that this object wrote and none of the last versions holds."""
        if len(self._versions) < self.keep:
            return
        for part, run in self._written - set().union(*self._versions):
            self._remove(spark, f"data/{RUN}={run}/{part}")
            self._written.discard((part, run))

    def read(self, spark: SparkSession, values: Iterable[str] | None = None) -> DataFrame:
        """The table, or only its partitions with the given ``values``; no other folder is looked at."""
        partitions, text = self._partitions(spark)
        if text is None:
            raise FileNotFoundError(f"no complete version of the table {self.path}")
        schema = StructType.fromJson(json.loads(text))
        if values is not None:
            wanted = {f"{self.partition_col}={value}" for value in values}
            partitions = {p: r for p, r in partitions.items() if p in wanted}
        if not partitions:
            return spark.createDataFrame([], schema)
        folders = [f"{self.path}/data/{RUN}={run}/{name}" for name, run in partitions.items()]
        return (spark.read.schema(schema).option("basePath", f"{self.path}/data").parquet(*folders)
                .select(*schema.names))
