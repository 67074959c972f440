"""Runs that are repeated, interrupted or made side by side."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimsmith.plans.monthly_fact import load_monthly_fact
from dimsmith.plans.warehouse import WarehouseCheckError, fact_rows, load_warehouse, read_star, stage_dimensions
from dimsmith.plans.warehouse_jobs import run_warehouse
from dimsmith.session import scratch_path
from dimsmith.sources.extracts import load_sales_sources
from dimsmith.storage import OutdatedWriteError, TableStore
from dimsmith.streaming import incremental, order_stream
from tests.conftest import shuffle_keys, table_dirs


def new_store(spark) -> TableStore:
    return TableStore(spark, scratch_path(spark, "repeated"))


def sold(store: TableStore) -> tuple:
    return tuple(order_stream.streamed_star(store).fact_sales.agg(F.count("*"), F.sum("quantity"), F.sum("amount")).first())


def test_a_new_city_moves_no_customer_and_no_sale(spark):
    sources, store = load_sales_sources(spark, table_dirs()[0]), new_store(spark)
    run_warehouse(store, sources.with_(cities=sources.cities.where("city_id < 2000")))
    before, cities = sold(store), store.read("customers").select("customer_id", "city_id")
    run_warehouse(store, sources)
    assert sold(store) == before
    assert cities.exceptAll(store.read("customers").select("customer_id", "city_id")).isEmpty()


def test_a_moved_customer_takes_the_sales_along(spark):
    sources, store = load_sales_sources(spark, table_dirs()[0]), new_store(spark)
    run_warehouse(store, sources)
    before = sold(store)
    moved = F.when(F.col("customer_id") % 3 == 0, F.col("city_id") % 2000 + 1).otherwise(F.col("city_id"))
    run_warehouse(store, sources.with_(customers=sources.customers.withColumn("city_id", moved)))
    assert sold(store) == before


def test_a_load_from_outdated_rows_is_refused(spark):
    store = new_store(spark)
    store.save(spark.range(1), "numbers")
    before = store.current()
    other = store.stage(store.read("numbers").union(spark.range(1, 2)), "numbers")
    store.save(store.read("numbers").union(spark.range(2, 3)), "numbers")
    with pytest.raises(OutdatedWriteError, match="numbers"):
        store.commit({"numbers": other}, based_on=before)
    assert sorted(r[0] for r in store.read("numbers").collect()) == [0, 2]


def test_commits_of_two_writers_both_survive(spark, monkeypatch):
    store = new_store(spark)
    one, two = (store.stage(spark.range(n), name) for n, name in ((1, "one"), (2, "two")))
    other, read = TableStore(spark, store.root), store._manifests
    pending = [{"two": two}]

    def read_then_lose_the_race():
        found = read()
        if pending:
            other.commit(pending.pop())
        return found

    monkeypatch.setattr(store, "_manifests", read_then_lose_the_race)
    store.commit({"one": one})
    assert set(other.current()) == {"one", "two"}


def test_run_mark_never_moves_back(spark):
    sources, store = load_sales_sources(spark, table_dirs()[0]), new_store(spark)
    incremental.incremental_fact_load(store, sources)
    mark = incremental.last_mark(store.read(incremental.RUN_LOG), "fact_sales")
    older = sources.with_(order_headers=sources.order_headers.where(F.col("order_date") < F.lit(mark)))
    incremental.incremental_fact_load(store, older, lookback=dt.timedelta(days=30))
    assert incremental.last_mark(store.read(incremental.RUN_LOG), "fact_sales") == mark


def test_incremental_loads_add_up_to_a_full_load(spark):
    sources, store, whole = load_sales_sources(spark, table_dirs()[0]), new_store(spark), new_store(spark)
    early = sources.order_headers.where("order_date < '2024-01-01'")
    incremental.incremental_fact_load(store, sources.with_(order_headers=early))
    before = sold(store)
    incremental.incremental_fact_load(store, sources)
    load_warehouse(whole, sources)
    assert before[0] < sold(store)[0]
    assert sold(store) == sold(whole)


def test_a_star_that_fails_its_checks_is_not_published(spark):
    sources, store = load_sales_sources(spark, table_dirs()[0]), new_store(spark)
    with pytest.raises(WarehouseCheckError, match="fact_empty=1"):
        load_warehouse(store, sources.with_(order_lines=sources.order_lines.limit(0)))
    assert store.current() == {}


def test_stream_survives_a_stop_after_the_fact_was_committed(spark, monkeypatch):
    sources, store = load_sales_sources(spark, table_dirs()[0]), new_store(spark)
    path, checkpoint = scratch_path(spark, "lines"), scratch_path(spark, "stream")
    sources.order_lines.where("line_id % 2 = 0").coalesce(1).write.parquet(path)
    process = order_stream.process_batch

    def stop_after_commit(*args):
        process(*args)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(order_stream, "process_batch", stop_after_commit)
    try:
        order_stream.run_order_stream(spark, store, sources, path, checkpoint)
    except Exception as stopped:
        assert "stopped for the test" in str(stopped)
    once = sold(store)
    monkeypatch.setattr(order_stream, "process_batch", process)
    order_stream.run_order_stream(spark, store, sources, path, checkpoint)
    assert sold(store) == once
    rest = scratch_path(spark, "lines")
    sources.order_lines.where("line_id % 2 = 1").coalesce(1).write.parquet(rest)
    order_stream.run_order_stream(spark, store, sources, rest, scratch_path(spark, "stream"))
    assert sold(store)[1] > once[1]


def arrive(rows, folder: str, keep: str) -> None:
    rows.where(keep).coalesce(1).write.mode("append").parquet(folder)


def test_lines_wait_for_their_order_across_a_stop(spark):
    sources, store, whole = load_sales_sources(spark, table_dirs()[0]), new_store(spark), new_store(spark)
    lines, orders, checkpoint = (scratch_path(spark, name) for name in ("lines", "orders", "stream"))
    # Orders of odd lines come later than the lines, those of even ones earlier.
    arrive(sources.order_headers, orders, "order_id % 2 = 0")
    arrive(sources.order_lines, lines, "order_id % 2 = 1")
    order_stream.run_sales_streams(spark, store, sources, orders, lines, checkpoint)
    assert sold(store)[0] == 0
    arrive(sources.order_headers, orders, "order_id % 2 = 1")
    arrive(sources.order_lines, lines, "order_id % 2 = 0")
    arrive(sources.order_lines, lines, "line_id % 5 = 0")  # delivered again
    order_stream.run_sales_streams(spark, store, sources, orders, lines, checkpoint)
    load_warehouse(whole, sources)
    assert sold(store) == sold(whole)
    expected = fact_rows(read_star(whole))
    assert expected.exceptAll(order_stream.streamed_fact_rows(store)).isEmpty()


def test_waiting_lines_take_little_disk(spark):
    """What is remembered between runs stays smaller than the files that arrived."""
    sources, store = load_sales_sources(spark, table_dirs()[0]), new_store(spark)
    lines, orders, checkpoint = (scratch_path(spark, name) for name in ("lines", "orders", "stream"))
    arrive(sources.order_headers, orders, "order_id % 2 = 0")
    arrive(sources.order_lines, lines, "true")
    order_stream.run_sales_streams(spark, store, sources, orders, lines, checkpoint)
    once = sold(store)
    # Made up for the test: a later copy of a line with another quantity is ignored.
    arrive(sources.order_lines.withColumn("quantity", F.lit(1000).cast("long")), lines, "line_id % 7 = 0")
    order_stream.run_sales_streams(spark, store, sources, orders, lines, checkpoint)
    assert sold(store) == once

    def size(folder: str) -> int:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()

    assert size(checkpoint) < size(lines) + size(orders)


def test_finished_batches_are_merged(spark, monkeypatch):
    monkeypatch.setattr(order_stream, "MERGED_AT_ONCE", 2)
    sources, store, whole = load_sales_sources(spark, table_dirs()[0]), new_store(spark), new_store(spark)
    store.commit(stage_dimensions(store, sources)[1])
    lines = sources.order_lines.dropDuplicates(["line_id"])
    for epoch in range(6):
        order_stream.process_batch(store, sources, lines.where(F.col("line_id") % 6 == epoch), epoch)
        order_stream.process_batch(store, sources, lines.where(F.col("line_id") % 6 == epoch), epoch)  # replayed
    assert len(store.current()[order_stream.BATCHES]) < 5
    load_warehouse(whole, sources)
    assert sold(store) == sold(whole)


def test_a_load_leaves_the_files_of_other_months(spark):
    sources, store, whole = load_sales_sources(spark, table_dirs()[0]), new_store(spark), new_store(spark)
    moved = F.when(F.col("order_id") % 100 == 0, F.col("order_date") - F.expr("INTERVAL 31 DAYS")).otherwise(
        F.col("order_date"))
    june = sources.order_headers.where("date_trunc('month', order_date) = '2024-06-01'")
    rest = sources.order_headers.join(june, "order_id", "left_anti")
    first = load_monthly_fact(store, sources.with_(order_headers=rest.unionByName(june.withColumn("order_date", moved))))
    before, keys = store.current()["fact_sales"], store.read("fact_sales").select("fact_key", "product_id", "order_id")
    assert sorted(before) == [str(month) for month in first]
    # Only the re-dated orders are loaded again: they leave May for June.
    late = june.where("order_id % 100 = 0")
    written = load_monthly_fact(store, sources.with_(
        order_headers=late, order_lines=sources.order_lines.join(late, "order_id", "left_semi")))
    after = store.current()["fact_sales"]
    assert written == [202405, 202406]
    assert {month for month in before if before[month] != after[month]} == {"202405", "202406"}
    load_warehouse(whole, sources)
    assert sold(store) == sold(whole)
    assert fact_rows(read_star(whole)).exceptAll(fact_rows(read_star(store))).isEmpty()
    assert keys.exceptAll(store.read("fact_sales").select(*keys.columns)).isEmpty()
    assert load_monthly_fact(store, sources) == [] and store.current()["fact_sales"] == after


def test_stored_months_come_to_the_new_rows(spark, monkeypatch):
    """Shuffling the new rows by product and order would move all sales once more."""
    sources, store, plans = load_sales_sources(spark, table_dirs()[0]), new_store(spark), []
    load_monthly_fact(store, sources)
    stage = TableStore.stage

    def noted(self, df, name, *args):
        if name == "fact_changes":
            plans.append(shuffle_keys(df))
        return stage(self, df, name, *args)

    monkeypatch.setattr(TableStore, "stage", noted)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if orders were too many to broadcast
    try:
        assert load_monthly_fact(store, sources) == []
    finally:
        spark.conf.set(limit, before)
    assert "order_id" in plans[0] and not [k for k in plans[0] if "product_id" in k or k == "time_key"]


def test_stored_sales_stay_where_their_order_is(spark):
    sources, store = load_sales_sources(spark, table_dirs()[0]), new_store(spark)
    load_warehouse(store, sources)
    star = read_star(store)
    assert shuffle_keys(star.fact_sales.groupBy("order_id").count()) == []
    assert not any("product_id" in keys for keys in shuffle_keys(fact_rows(star)))
    assert fact_rows(star).count() == star.fact_sales.count() > 0


def test_a_table_in_buckets_without_rows_keeps_its_columns(spark):
    store = new_store(spark)
    assert store.save(spark.range(3).where("id > 3"), "none", bucket_by="id").collect() == []
    assert store.read("none").columns == ["id"]
