"""Writers: CSV and SQL-text exports, whole-table refreshes, guarded first
loads and the year-partitioned fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType

from dimsmith.functions import plain_number, sql_literal
from dimsmith.storage import TableStore

# Export header of the city catalog, in column order.
CITY_CSV_HEADER = ["ciudadid", "nombre", "provincia", "latitud", "longitud", "zona_horaria"]
# Target table and column list of the city catalog's SQL export.
CITY_SQL_TABLE = "CIUDAD"
CITY_SQL_COLUMNS = ["CIUDADID", "NOMBRE", "PROVINCIA", "LATITUD", "LONGITUD", "ZONA_HORARIA"]


def _as_plain_text(df: DataFrame) -> DataFrame:
    """Numbers as plain decimal text with their stored scale."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, NumericType):
            c = plain_number(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def sink_csv(df: DataFrame, path: str, header: list[str] | None = None,
             single_file: bool = False) -> None:
    """Write UTF-8 CSV with one header per file.

    Fields holding a comma, quote or line break are double-quoted with inner
    quotes doubled; NULL is an empty field; values keep their spaces.
    """
    out = _as_plain_text(df)
    if header:
        out = out.toDF(*header)
    if single_file:
        out = out.coalesce(1)
    (out.write.mode("errorifexists")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def sql_insert_statements(df: DataFrame, table: str, columns: list[str],
                          key: str) -> DataFrame:
    """One ``INSERT`` statement per row: text single-quoted with quotes
    doubled, numbers bare, NULL as the word NULL.  Returns ``(key, statement)``."""
    values = [sql_literal(F.col(f"`{f.name}`"), isinstance(f.dataType, (NumericType, DecimalType)))
              for f in df.schema.fields]
    statement = F.concat(F.lit(f"INSERT INTO {table} ({', '.join(columns)}) VALUES ("),
                         F.concat_ws(", ", *values), F.lit(");"))
    return df.select(F.col(key), statement.alias("statement"))


def sink_sql_inserts(df: DataFrame, table: str, columns: list[str], key: str,
                     path: str) -> DataFrame:
    """Export rows as an SQL script: ``DELETE FROM <table>;``, one INSERT per
    row in key order, then ``COMMIT;``.  Reading the part files in name order
    gives the script.  Returns the statements."""
    statements = sql_insert_statements(df, table, columns, key)
    body = statements.select(F.lit(0).alias("_part"), F.col(key).cast("long").alias("_k"),
                             "statement")
    spark = df.sparkSession
    edges = spark.createDataFrame(
        [(-1, 0, f"DELETE FROM {table};"), (1, 0, "COMMIT;")],
        "_part int, _k long, statement string")
    (body.unionByName(edges).orderBy("_part", "_k").select("statement")
     .write.mode("errorifexists").text(path))
    return statements


def sink_full_refresh(store: TableStore, df: DataFrame, name: str) -> DataFrame:
    """Replace a table's whole content; readers see the old or the new
    version, never a mix."""
    return store.save(df, name)


def load_if_empty(store: TableStore, df: DataFrame, name: str) -> bool:
    """Load ``df`` only when the target is absent or has no rows.

    Returns whether anything was written, so a re-run changes nothing.
    """
    current = store.read(name)
    if current is not None and not current.isEmpty():
        return False
    store.save(df, name)
    return True


def sink_partitioned_fact(df: DataFrame, path: str, partition_col: str = "year") -> None:
    """Write fact rows partitioned by ``partition_col``, replacing only the
    partitions present in ``df`` (dynamic partition overwrite)."""
    # No repartition by year: one year may hold most rows.  Each task sorts its
    # own rows by year so it keeps one open file at a time.
    (df.sortWithinPartitions(partition_col)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
