"""Incremental loads driven by a run log (a high-water mark per process).

The run log holds one row per process: ``process, last_run, notes``.  An
incremental fact load reads only orders dated after the process's mark
(minus an optional look-back), upserts them into the existing star and
records the new mark in the same commit as the star, so a stop at any point
either leaves the old mark and star or the new ones; a restart resumes from
the committed mark and, since every step is an upsert, ends with the same
tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith import schemas
from dimsmith.operators.merge import merge_upsert
from dimsmith.plans.warehouse import BROADCAST_ROWS, fact_rows, load_warehouse, read_star
from dimsmith.sources.extracts import SalesSources
from dimsmith.storage import TableStore

RUN_LOG = "run_log"


def mark_run(run_log: DataFrame | None, process: str, at: dt.datetime | None,
             spark: SparkSession | None = None) -> DataFrame:
    """Record ``at`` as the process's last run.  An existing process keeps its
    notes; a new one is added with NULL notes; other processes are unchanged.
    Names are compared exactly."""
    session = spark or run_log.sparkSession
    source = session.createDataFrame([(process, at)], "process string, last_run timestamp_ntz")
    if run_log is None:
        return source.withColumn("notes", F.lit(None).cast("string"))
    return merge_upsert(run_log, source, ["process"], ["last_run"]).select(*schemas.RUN_LOG.fieldNames())


def last_mark(run_log: DataFrame | None, process: str) -> dt.datetime | None:
    """The process's recorded last run, or None."""
    if run_log is None:
        return None
    row = run_log.where(F.col("process") == process).select("last_run").first()
    return row[0] if row else None


def incremental_fact_load(store: TableStore, sources: SalesSources, process: str = "fact_sales",
                          lookback: dt.timedelta = dt.timedelta(0),
                          new_mark: dt.datetime | None = None) -> DataFrame:
    """Load orders dated strictly after ``mark - lookback`` into the star in
    ``store`` and record the run.

    With no mark every order loads.  The recorded mark is ``new_mark`` or,
    by default, the latest order date loaded (the high-water mark), so it is
    always comparable with order dates; it never moves back.  Returns the fact rows of the loaded
    orders.
    """
    spark = sources.order_lines.sparkSession
    log = store.read(RUN_LOG)
    mark = last_mark(log, process)
    orders, lines = sources.order_headers, sources.order_lines
    if mark is not None:
        orders = orders.where(F.col("order_date") > F.lit(mark - lookback))
        # Lines of few new orders are picked out where they are read; otherwise all
        # lines meet their orders in the load's own shuffle.
        new_orders = orders.select("order_id")
        if new_orders.count() <= BROADCAST_ROWS:
            lines = lines.join(F.broadcast(new_orders), "order_id", "left_semi")
    if new_mark is None:
        high = orders.agg(F.max("order_date")).first()[0]
        new_mark = max((at for at in (high, mark) if at is not None), default=None)
    log_after = mark_run(log, process, new_mark, spark)
    load_warehouse(store, sources.with_(order_headers=orders, order_lines=lines), also_commit={RUN_LOG: log_after})
    loaded = orders.where(F.col("order_date").isNotNull()).select("order_id")
    star = read_star(store)
    return fact_rows(star.with_(fact_sales=star.fact_sales.join(loaded, "order_id", "left_semi")))
