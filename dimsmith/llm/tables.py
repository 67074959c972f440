"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimsmith.session import scratch_path


def written(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` as Parquet under the session's checkpoint folder and read
    them back.

    This cuts the lineage, so a lost executor costs a re-read and not a
    re-computation.  Unlike a checkpoint it also forgets how the rows were
    partitioned: a later join shuffles both sides itself, and adaptive
    execution can then split a key that holds many rows.
    """
    return _write(rows, scratch_path(rows.sparkSession, label))


def _write(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Rounds:
    """A table that an iteration writes anew in every round.

    Once a round is complete nothing reads the one before it any more, and its
    folder, made here, is removed: disk use does not grow with the rounds.
    """

    def __init__(self, label: str):
        self.label = label
        self.path = None

    def write(self, rows: DataFrame) -> DataFrame:
        spark, before = rows.sparkSession, self.path
        self.path = scratch_path(spark, self.label)
        table = _write(rows, self.path)
        if before:
            old = spark._jvm.org.apache.hadoop.fs.Path(before)
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
        return table
