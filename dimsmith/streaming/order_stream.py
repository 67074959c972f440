"""Maintain the sales fact from order lines, or orders and lines, arriving as streams.

Each micro-batch is summed per product and order and written as a part of its
own in the table ``fact_batches``; nothing written before is touched.  Reading
adds the parts up, and finished parts are merged now and then, sixteen at a
time, so their number stays small.  A batch replayed after a stop replaces its
own part: nothing is counted twice or lost.

The line ids seen so far are in Spark's state store, which survives restarts
through the query's checkpoint.

When orders arrive as a stream too, orders and lines are kept in tables as they
come.  There lines wait for their order, however long, in a fraction of the room
that a state store takes.  When all available files are consumed, both meet and the
stream's sales are published anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dimsmith import schemas
from dimsmith.plans.warehouse import Star, fact_rows, fact_source, load_dim_time, read_star, stage_dimensions
from dimsmith.sources.extracts import SalesSources
from dimsmith.storage import TableStore

BATCHES = "fact_batches"
ARRIVED_ORDERS, ARRIVED_LINES = "arrived_orders", "arrived_lines"
MERGED_AT_ONCE = 16
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def added_up(parts: DataFrame) -> DataFrame:
    """One row per product, order, time and location; NULL where nothing was summed.
    If a product changed its category between batches, the newer one counts."""
    return parts.groupBy("product_id", "order_id", "time_key", "location_key").agg(
        F.max("category_key").alias("category_key"), F.sum("quantity").alias("quantity"),
        F.sum("amount").cast(schemas.AMOUNT).alias("amount"))


def first_arrived(rows: DataFrame) -> DataFrame:
    """Of the rows with one id, which is the first column, the one from the earliest ``batch``."""
    key, *others = (c for c in rows.columns if c != "batch")
    return rows.groupBy(key).agg(*(F.min_by(c, "batch").alias(c) for c in others), F.min("batch").alias("batch"))


def merge_finished(store: TableStore, stream: str, epoch: int, table: str = BATCHES,
                   merge: Callable[[DataFrame], DataFrame] = added_up) -> tuple[dict[str, str], list[str]]:
    """Merge parts of batches before ``epoch``, which are never replayed.

    Parts have a level; so many of one level become one of the next, and each
    row is rewritten once per level only.  Returns the new part and those it replaces."""
    levels: dict[int, list[str]] = {}
    for part in store.current().get(table, {}):
        name, level, last = part.split(".")
        if name == stream and int(last) < epoch:
            levels.setdefault(int(level), []).append(part)
    for level, parts in sorted(levels.items()):
        if len(parts) >= MERGED_AT_ONCE:
            merged = store.stage(merge(store.read(table, parts=parts)), table)
            return {f"{stream}.{level + 1}.{epoch - 1}": merged}, parts
    return {}, []


def _stream_id(checkpoint: str) -> str:
    return hashlib.md5(checkpoint.encode()).hexdigest()[:12]


def process_batch(store: TableStore, sources: SalesSources, batch: DataFrame, epoch_id: int, stream: str = "") -> None:
    """Add one micro-batch of new order lines, with the static orders."""
    rows, stream = fact_source(sources.with_(order_lines=batch), read_star(store)), _stream_id(stream)
    merged, replaced = merge_finished(store, stream, epoch_id)
    part = {f"{stream}.0.{epoch_id}": store.stage(rows, BATCHES)}
    store.commit({BATCHES: {**merged, **part}}, removed={BATCHES: replaced})


def keep_arrived(store: TableStore, table: str, batch: DataFrame, epoch_id: int, stream: str = "") -> None:
    """Keep one micro-batch of orders or order lines, and add the dates of orders to
    the time dimension."""
    stream = _stream_id(stream)
    merged, replaced = merge_finished(store, stream, epoch_id, table, first_arrived)
    part = store.stage(batch.withColumn("batch", F.lit(epoch_id).cast("long")), table)
    versions = {table: {**merged, f"{stream}.0.{epoch_id}": part}}
    if table == ARRIVED_ORDERS:
        versions["dim_time"] = store.stage(load_dim_time(store.read("dim_time"), store.open(part)), "dim_time")
    store.commit(versions, removed={table: replaced})


def publish_arrived(store: TableStore, sources: SalesSources, stream: str = "") -> None:
    """Publish the sales of all lines and orders that a stream has brought, each id once,
    in place of those published before."""
    stream, current = _stream_id(stream), store.current()

    def parts(table: str) -> list[str]:
        return [part for part in current.get(table, {}) if part.startswith(stream)]

    def arrived(table: str, schema: StructType) -> DataFrame:
        schema = StructType([*schema.fields, StructField("batch", LongType())])
        return first_arrived(store.read(table, schema, parts(table))).drop("batch")

    sales = fact_source(sources.with_(order_lines=arrived(ARRIVED_LINES, schemas.ORDER_LINES),
                                      order_headers=arrived(ARRIVED_ORDERS, schemas.ORDERS)), read_star(store))
    store.commit({BATCHES: {f"{stream}.0.0": store.stage(sales, BATCHES)}}, removed={BATCHES: parts(BATCHES)})


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Keep the state of streams started here in RocksDB: it grows with the lines
    and need not fit in memory."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKS_DB)
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


def _consume(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    with _state_on_disk(stream.sparkSession):
        query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    query.awaitTermination()


def _arriving(spark: SparkSession, schema: StructType, path: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def run_order_stream(spark: SparkSession, store: TableStore, sources: SalesSources,
                     lines_path: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Consume every order-line file available under ``lines_path`` and stop.

    Call again after a stop (or when new files arrive) with the same
    ``checkpoint``: the stream resumes where it stopped.  The dimensions are
    refreshed at every start, so lines of orders that are new since then count;
    for orders that arrive while it runs, see :func:`run_sales_streams`.
    """
    store.commit(stage_dimensions(store, sources)[1])
    # Each line id counts once, however late it comes again.
    _consume(_arriving(spark, schemas.ORDER_LINES, lines_path, files_per_batch).dropDuplicates(["line_id"]),
             lambda batch, epoch: process_batch(store, sources, batch, epoch, checkpoint), checkpoint)


def run_sales_streams(spark: SparkSession, store: TableStore, sources: SalesSources, orders_path: str,
                      lines_path: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Consume every file of orders and of order lines available, and stop.

    Either may come first.  A line waits in the store until its order arrives, also
    while the streams are stopped.  ``sources`` gives the products,
    customers and the catalog; its orders and lines are not read.  Call again
    with the same ``checkpoint`` to resume.
    """
    no_orders = sources.with_(order_headers=spark.createDataFrame([], schemas.ORDERS))
    store.commit(stage_dimensions(store, no_orders)[1])
    orders = _arriving(spark, schemas.ORDERS, orders_path, files_per_batch).where("order_date IS NOT NULL")
    lines = _arriving(spark, schemas.ORDER_LINES, lines_path, files_per_batch)
    for table, rows in ((ARRIVED_ORDERS, orders), (ARRIVED_LINES, lines)):
        _consume(rows, lambda batch, epoch, table=table: keep_arrived(store, table, batch, epoch, checkpoint),
                 f"{checkpoint}/{table}")
    publish_arrived(store, no_orders, checkpoint)


def streamed_star(store: TableStore) -> Star:
    """The star with the streamed fact, all batches added up."""
    star, parts = read_star(store), store.read(BATCHES)
    return star.with_(fact_sales=star.fact_sales if parts is None else added_up(parts.repartition("order_id")))


def streamed_fact_rows(store: TableStore) -> DataFrame:
    """The streamed fact with dates, categories and locations."""
    return fact_rows(streamed_star(store))
