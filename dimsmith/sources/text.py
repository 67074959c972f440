"""Readers of raw text inputs: gazetteer lines, the province-code lookup,
hierarchy CSV files, SQL dumps and zipped gazetteer files.

Line-oriented readers keep each line's position in its file, because several
catalog rules ("first", "last", "in file order") depend on input order.  The
position is computed without moving data: rows are numbered inside each file
split as they are scanned, and each split is shifted by the number of lines in
the splits before it.  Only the per-split counts (one row per split) are
aggregated and broadcast.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dimsmith.functions import strip_ws

GAZETTEER_MIN_FIELDS = 19

# The archive reader runs in Python workers; shipping this module's functions
# by value lets executors run it without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bits of monotonically_increasing_id that hold the row index within a partition.
_ROW_BITS = (1 << 33) - 1


def number_lines_in_files(df: DataFrame, out_col: str = "line_no") -> DataFrame:
    """Add the 1-based position of each row within its source file.

    Must be applied directly to a file scan (no shuffle in between).  Adds
    ``file_name`` (the full path) and ``out_col``.
    """
    tagged = (df
              .withColumn("_file", F.col("_metadata.file_path"))
              .withColumn("_block", F.col("_metadata.file_block_start"))
              .withColumn("_row", F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))))
    splits = (tagged.groupBy("_file", "_block")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")))
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per file split: bounded by the number of input splits.
    numbered = tagged.join(F.broadcast(splits.drop("_n")), ["_file", "_block"])
    return (numbered
            .withColumn(out_col, F.col("_offset") + F.col("_row") - F.col("_first") + F.lit(1))
            .withColumnRenamed("_file", "file_name")
            .drop("_block", "_row", "_first", "_offset"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of UTF-8 text files as ``(file_name, line_no, line)``."""
    raw = spark.read.text(path)
    return number_lines_in_files(raw).select("file_name", "line_no", F.col("value").alias("line"))


def split_stripped(line_col, sep: str = "\t"):
    """Strip a line of surrounding white space and split it on ``sep``,
    keeping empty fields."""
    return F.split(strip_ws(line_col), re.escape(sep), -1)


def scan_gazetteer(lines: DataFrame, min_fields: int = GAZETTEER_MIN_FIELDS) -> DataFrame:
    """Gazetteer lines as field lists; lines with too few fields are dropped.

    A line whose empty last field vanished when the line was stripped counts
    as short.  Fields themselves are not stripped.
    """
    return (lines
            .select("file_name", "line_no", split_stripped(F.col("line")).alias("fields"))
            .where(F.size("fields") >= min_fields))


def scan_code_lookup(lines: DataFrame) -> DataFrame:
    """The province-code lookup as ``(code, name, pos)``.

    Each line is stripped and split on tab; lines with fewer than two fields
    are skipped.  A repeated code takes the name of its last line, kept at the
    position of its first line.
    """
    parts = (lines
             .select("line_no", split_stripped(F.col("line")).alias("f"))
             .where(F.size("f") >= 2)
             .select("line_no", F.col("f")[0].alias("code"), F.col("f")[1].alias("name")))
    return (parts.groupBy("code")
            .agg(F.max_by("name", "line_no").alias("name"), F.min("line_no").alias("pos")))


# --- hierarchy CSV files -------------------------------------------------

def scan_csv_checked(spark: SparkSession, path: str,
                     required: list[str]) -> DataFrame:
    """Read CSV files with a header, binding columns by name, each file by its own header.

    Header names are stripped and upper-cased; a file that lacks a required column
    is an error.  Values stay text, stripped of surrounding white space, with
    absent values as ''.  A missing or empty file gives no rows.  Returns
    ``row_no`` (1-based position in its file), ``file_name`` and the required
    columns, lower-cased.  Quoted values may hold line breaks, so each file is
    read by one task.
    """
    wanted = [r.upper() for r in required]
    out_schema = StructType([StructField("row_no", LongType()), StructField("file_name", StringType())]
                            + [StructField(r.lower(), StringType()) for r in wanted])
    hconf = spark._jsc.hadoopConfiguration()
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not jpath.getFileSystem(hconf).globStatus(jpath):
        return spark.createDataFrame([], out_schema)
    # A header is one line, so none has more columns than the line with most commas.
    widest = spark.read.text(path).agg(F.max(F.size(F.split("value", ",")))).first()[0]
    if widest is None:
        return spark.createDataFrame([], out_schema)
    columns = [f"_c{i}" for i in range(widest)]
    raw = (spark.read.schema(StructType([StructField(c, StringType()) for c in columns]))
           .option("escape", '"').option("multiLine", True).option("mode", "PERMISSIVE").csv(path))
    records = number_lines_in_files(raw, "row_no").select("row_no", "file_name", F.array(*columns).alias("fields"))
    headers = records.where("row_no = 1").select(
        "file_name", F.transform("fields", lambda name: F.upper(strip_ws(name))).alias("names"))
    lacking = F.array_except(F.array(*map(F.lit, wanted)), "names")
    incomplete = headers.select("file_name", lacking.alias("missing")).where(F.size("missing") > 0).first()
    if incomplete:
        raise ValueError(f"CSV {incomplete['file_name']} lacks required column(s): {', '.join(incomplete['missing'])}")

    def value(name: str) -> Column:
        place = F.array_position("names", F.lit(name)).cast("int") - 1
        return F.coalesce(strip_ws(F.get("fields", place)), F.lit("")).alias(name.lower())

    return records.where("row_no > 1").join(headers, "file_name").select(
        (F.col("row_no") - 1).alias("row_no"), "file_name", *map(value, wanted))


# --- SQL dumps ------------------------------------------------------------

# One parenthesised tuple; quotes are single and doubled inside text, and
# parentheses inside quotes belong to the text.
_TUPLE = r"\((?:'(?:[^']|'')*+'|[^'()])*+\)"
# The tuple list that follows the first VALUES keyword, up to the first
# character that cannot continue it (the statement's ';').
_VALUES_LIST = r"(?is)VALUES\s*+((?:" + _TUPLE + r"\s*+,?\s*+)*+)"
_TUPLE_BODY = r"\(((?:'(?:[^']|'')*+'|[^'()])*+)\)"
# A comma followed by an even number of quotes lies outside quoted text.
_FIELD_SEP = r",(?=(?:[^']*'[^']*')*+[^']*$)"


def read_sql_dumps(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Whole dump files as ``(file_name, body)``, decoded from ``encoding``.

    Each file is read by one task, so the work scales with the number of
    files.  Bytes that are not valid UTF-8 raise an error.
    """
    files = spark.read.format("binaryFile").load(path)
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    if encoding.upper().replace("-", "") == "UTF8":
        body = F.try_validate_utf8(F.col("content").cast("string"))
        body = F.when(body.isNull(), F.raise_error(F.concat(F.lit("invalid UTF-8 in "), F.col("path")))) \
            .otherwise(body)
    else:
        body = F.decode(F.col("content"), encoding)
    return files.select(name.alias("file_name"), body.alias("body"))


def scan_sql_values(dumps: DataFrame, arity: int | dict[str, int],
                    level_col: str = "level") -> DataFrame:
    """The value tuples after the first VALUES of each dump, as text fields.

    ``arity`` is the expected number of fields, or a mapping from the dump's
    level to it; tuples of another arity are dropped but still counted in
    ``pos`` (1-based position among the file's tuples).  Fields are trimmed
    of spaces and unquoted (a doubled quote stands for one).
    """
    if isinstance(arity, dict):
        expected = F.element_at(F.create_map(*[x for k, v in arity.items()
                                               for x in (F.lit(k), F.lit(v))]), F.col(level_col))
    else:
        expected = F.lit(arity)
    region = F.regexp_extract(F.col("body"), _VALUES_LIST, 1)
    tuples = F.regexp_extract_all(region, F.lit(_TUPLE_BODY), 1)
    exploded = (dumps
                .where(F.col("body").rlike("(?i)VALUES"))
                .select("file_name", expected.alias("_arity"),
                        F.posexplode(tuples).alias("_i", "_tuple")))
    raw_fields = F.split(F.col("_tuple"), _FIELD_SEP, -1)

    def unquote(x):
        t = F.trim(x)
        quoted = t.startswith(F.lit("'")) & t.endswith(F.lit("'")) & (F.length(t) >= 2)
        inner = F.replace(F.substring(t, F.lit(2), F.length(t) - 2), F.lit("''"), F.lit("'"))
        return F.when(quoted, inner).otherwise(t)

    return (exploded
            .select("file_name", (F.col("_i") + 1).cast("long").alias("pos"),
                    F.transform(raw_fields, unquote).alias("fields"), "_arity")
            .where(F.size("fields") == F.col("_arity"))
            .drop("_arity"))


def dumps_without_values(dumps: DataFrame) -> DataFrame:
    """Dumps that hold no VALUES clause, reported by file name."""
    return (dumps.where(~F.col("body").rlike("(?i)VALUES"))
            .select("file_name", F.lit("no VALUES clause").alias("problem")))


# --- zipped gazetteer files ----------------------------------------------

_ZIP_SCHEMA = StructType([
    StructField("archive", StringType()),
    StructField("pos", LongType()),
    StructField("line", StringType()),
    StructField("error", StringType()),
])
_LINES_AT_ONCE = 50_000


def _pick_member(archive_name: str, names: list[str]) -> str | None:
    stem = archive_name.rsplit("/", 1)[-1]
    stem = stem[:-4] if stem.lower().endswith(".zip") else stem
    wanted = f"{stem}.txt".lower()
    for n in names:
        if n.lower().endswith(wanted):
            return n
    for n in names:
        if n.lower().endswith(".txt"):
            return n
    return None


def _zip_lines(batches):
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            archive = path.rsplit("/", 1)[-1]
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                member = _pick_member(archive, zf.namelist())
                if member is None:
                    yield pd.DataFrame({"archive": [archive], "pos": [None], "line": [None],
                                        "error": ["no text member"]})
                    continue
                # Universal newlines: LF, CRLF and CR all arrive as LF.
                with io.TextIOWrapper(zf.open(member), encoding="utf-8") as text:
                    first = 1
                    while lines := [line.removesuffix("\n") for line in islice(text, _LINES_AT_ONCE)]:
                        yield pd.DataFrame({"archive": archive, "pos": range(first, first + len(lines)),
                                            "line": lines, "error": None})
                        first += len(lines)


def scan_zip_text(spark: SparkSession, path: str) -> DataFrame:
    """Numbered lines ``(archive, pos, line, error)`` of the text member of each
    ZIP archive: the first member named ``<archive stem>.txt`` ignoring case, else
    the first ``.txt`` member.  An archive with neither gives one row with an
    ``error`` and no line.  Each archive is read by one task."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(_zip_lines, _ZIP_SCHEMA)
