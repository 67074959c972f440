"""Versioned Parquet tables with an atomic commit.

Plain Parquet cannot be updated in place, and overwriting a folder that the
current plan reads from fails.  A :class:`TableStore` therefore writes every
new version of a table to its own folder and makes versions visible through a
manifest: a small JSON file naming the current folder of each table.  A commit
writes the manifest under a temporary name and renames it to the next
sequence number, so readers see either the previous set of tables or the new
one, never a mix, and several tables (a whole star) can change together.

A table may also consist of parts, each in a folder of its own (a month of the
fact, one batch of a stream).  A commit then names the parts that are new; all
others stay where they are, files and all.

A table may be kept in buckets of one column.  Joins and sums by that column, with
another such table or with rows shuffled by it, then leave its rows where they are.

Failed or abandoned writes leave folders that no manifest names; they are
never read.  Nothing here deletes data.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimsmith.session import shuffle_partitions

_MANIFEST_PREFIX = "manifest-"
# Where a table's rows are: one folder, or one for each part.
Version = str | dict[str, str]


class OutdatedWriteError(RuntimeError):
    """Raised when a table changed after the rows meant to replace it were read."""


class TableStore:
    """A folder of versioned tables committed through manifests."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file-system access through Hadoop, so any cluster file system works --
    def _path(self, p: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self):
        hconf = self.spark._jsc.hadoopConfiguration()
        return self._path(self.root).getFileSystem(hconf)

    def _manifests(self) -> list[tuple[int, str]]:
        fs = self._fs()
        root = self._path(self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith(_MANIFEST_PREFIX) and name.endswith(".json"):
                found.append((int(name[len(_MANIFEST_PREFIX):-5]), name))
        return sorted(found)

    def _read_text(self, path: str) -> str:
        stream = self._fs().open(self._path(path))
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def current(self) -> dict[str, Version]:
        """Table name -> committed version, from the newest manifest."""
        manifests = self._manifests()
        if not manifests:
            return {}
        return json.loads(self._read_text(f"{self.root}/{manifests[-1][1]}"))["tables"]

    def has(self, name: str) -> bool:
        return name in self.current()

    # -- reading and writing tables --
    def read(self, name: str, schema: StructType | None = None,
             parts: list[str] | None = None) -> DataFrame | None:
        """The committed version of ``name``, or only these ``parts`` of it; ``None``
        (or an empty frame with ``schema``) when there is none."""
        version = self.current().get(name)
        if isinstance(version, dict):
            version = [folder for part, folder in version.items() if parts is None or part in parts]
        if not version:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        if schema is None and isinstance(version, str):
            return self.open(version)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*([version] if isinstance(version, str) else version))

    def open(self, folder: str) -> DataFrame:
        """The rows of a staged or committed version, in buckets if it has them."""
        rows = self.spark.read.parquet(folder)
        _, *buckets = folder.rsplit("/", 1)[-1].split(".")
        if not buckets:
            return rows
        # Spark knows buckets from its catalog only.  The entry is not needed once the
        # rows are read by it; dropping it leaves the files.
        table, columns = f"v_{uuid.uuid4().hex}", ", ".join(f"`{c}` {kind}" for c, kind in rows.dtypes)
        self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY (`{buckets[0]}`) "
                       f"INTO {buckets[1]} BUCKETS LOCATION '{folder}'")
        try:
            return self.spark.table(table)
        finally:
            self.spark.sql(f"DROP TABLE {table}")

    def stage(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
              bucket_by: str | None = None) -> str:
        """Write ``df`` as a new, not yet visible version of ``name``.

        ``bucket_by`` is for rows that are shuffled by this column already: each task
        then writes whole buckets."""
        folder = f"{self.root}/{name}/v-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if bucket_by:
            count, table = shuffle_partitions(self.spark), f"v_{uuid.uuid4().hex}"
            bucketed = f"{folder}.{bucket_by}.{count}"
            writer.format("parquet").bucketBy(count, bucket_by).option("path", bucketed).saveAsTable(table)
            self.spark.sql(f"DROP TABLE {table}")
            if any(status.getPath().getName().startswith("part-") for status in self._fs().listStatus(self._path(bucketed))):
                return bucketed
            writer = df.limit(0).write  # no rows, no buckets: a plain file keeps the columns
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        return folder

    def stage_parts(self, df: DataFrame, name: str, part: str) -> dict[str, str]:
        """Write the rows of each value of the column ``part`` as a part of that
        name.  The column stays in the rows.  Large parts are spread over tasks."""
        folder, by = f"{self.root}/{name}/v-{uuid.uuid4().hex}", f"_{part}"
        df.withColumn(by, F.col(part)).hint("rebalance", by).write.partitionBy(by).parquet(folder, compression="zstd")
        names = (status.getPath().getName() for status in self._fs().listStatus(self._path(folder)))
        return {n.removeprefix(f"{by}="): f"{folder}/{n}" for n in names if n.startswith(f"{by}=")}

    def commit(self, versions: dict[str, Version], removed: dict[str, list[str]] | None = None,
               based_on: dict[str, Version] | None = None) -> None:
        """Make the staged versions current for their tables, all at once.

        Of a table in parts, those named are added or replaced and those in
        ``removed`` dropped.  A manifest continues the newest one.  If another writer
        has taken its number meanwhile, it is made anew from that writer's tables.
        With ``based_on``, the :meth:`current` tables that the new rows were made from,
        the commit fails when one of the written tables is no longer the same."""
        fs = self._fs()
        while True:
            manifests = self._manifests()
            number = manifests[-1][0] if manifests else 0
            tables = json.loads(self._read_text(f"{self.root}/{manifests[-1][1]}"))["tables"] if manifests else {}
            outdated = [name for name in versions if based_on is not None and tables.get(name) != based_on.get(name)]
            if outdated:
                raise OutdatedWriteError(f"changed by another writer: {', '.join(sorted(outdated))}")
            new = {**tables, **{name: self._combined(tables.get(name), version, (removed or {}).get(name, []))
                                for name, version in versions.items()}}
            body = json.dumps({"tables": new}, sort_keys=True).encode("utf-8")
            tmp = self._path(f"{self.root}/_tmp-{uuid.uuid4().hex}.json")
            out = fs.create(tmp, False)
            try:
                out.write(bytearray(body))
            finally:
                out.close()
            target = self._path(f"{self.root}/{_MANIFEST_PREFIX}{number + 1:010d}.json")
            if not fs.exists(target) and fs.rename(tmp, target):
                return
            fs.delete(tmp, False)
            if not fs.exists(target):
                raise RuntimeError(f"cannot write the manifest {target}")

    @staticmethod
    def _combined(old: Version | None, new: Version, removed: list[str]) -> Version:
        if isinstance(new, str):
            return new
        kept = old if isinstance(old, dict) else {}
        return {**{part: folder for part, folder in kept.items() if part not in removed}, **new}

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
             bucket_by: str | None = None) -> DataFrame:
        """Stage and commit one table; returns the committed version."""
        self.commit({name: self.stage(df, name, partition_by, bucket_by)})
        return self.read(name)
