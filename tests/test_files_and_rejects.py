"""Odd files, rejected rows and refused loads."""

from __future__ import annotations

import zipfile

import pytest
from pyspark.sql import functions as F

from dimsmith.functions import plain_number
from dimsmith.operators.joins import lookup_scalar_key, snapshot_unit_price
from dimsmith.plans import catalog_jobs
from dimsmith.plans.report_jobs import best_products_in_cities
from dimsmith.sources import text as txt
from dimsmith.sources.sinks import load_if_empty, sink_csv
from dimsmith.storage import TableStore


def test_archives_are_read_in_batches_and_those_without_text_listed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(txt, "_LINES_AT_ONCE", 2)
    with zipfile.ZipFile(tmp_path / "EC.zip", "w") as archive:
        archive.writestr("readme.txt", "x\n")
        archive.writestr("ec.TXT", "uno\r\ndos\rtres\n\ncuatro cinco".encode())
    with zipfile.ZipFile(tmp_path / "empty.zip", "w") as archive:
        archive.writestr("notes.md", "nothing\n")
    store = TableStore(spark, str(tmp_path / "store"))
    lines = catalog_jobs.load_zip_lines(store, f"{tmp_path}/*.zip").orderBy("pos").collect()
    assert [tuple(r) for r in lines] == [("EC.zip", i + 1, line) for i, line in
                                         enumerate(["uno", "dos", "tres", "", "cuatro cinco"])]
    assert [tuple(r) for r in store.read("zip_errors").collect()] == [("empty.zip", "no text member")]


def test_dumps_in_two_encodings(spark, tmp_path):
    statement = "INSERT INTO p VALUES (1, 'Cañar');"
    (tmp_path / "utf8.sql").write_bytes(statement.encode())
    (tmp_path / "latin.sql").write_bytes(statement.encode("latin-1"))
    for name, encoding in (("utf8.sql", "UTF-8"), ("latin.sql", "ISO-8859-1")):
        assert txt.read_sql_dumps(spark, f"{tmp_path}/{name}", encoding).first()["body"] == statement
    with pytest.raises(Exception, match="invalid UTF-8"):
        txt.read_sql_dumps(spark, f"{tmp_path}/latin.sql").collect()


def test_dumps_without_values_are_listed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    dumps = spark.createDataFrame([("a.sql", "provinces", "INSERT INTO p VALUES (1, 'Azuay');"),
                                   ("b.sql", "provinces", "COMMIT;")], "file_name string, level string, body string")
    assert [r["fields"] for r in catalog_jobs.load_dump_values(store, dumps).collect()] == [["1", "Azuay"]]
    assert [r["file_name"] for r in store.read("dump_errors").collect()] == ["b.sql"]


def test_cantons_without_province_are_listed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    cantons = spark.createDataFrame([(1, "0101", " 01 ", "Cuenca"), (2, "9901", "99", "Nowhere"), (3, "0102", None, "X")],
                                    "pos long, code string, province_code string, name string")
    provinces = spark.createDataFrame([(7, "01", "Azuay")], "province_id long, code string, name string")
    kept = catalog_jobs.load_canton_parents(store, cantons, provinces)
    assert [tuple(r) for r in kept.collect()] == [(1, "0101", "Cuenca", 7)]
    assert sorted(r["pos"] for r in store.read("canton_rejects").collect()) == [2, 3]


def test_csv_values_with_line_breaks_return_as_written(spark, tmp_path):
    rows = [("01", "two\nlines"), ("02", 'a "quoted", name'), ("03", "plain")]
    sink_csv(spark.createDataFrame(rows, "CODIGO string, NOMBRE string"), f"{tmp_path}/csv", single_file=True)
    back = txt.scan_csv_checked(spark, f"{tmp_path}/csv", ["codigo", "nombre"]).orderBy("row_no").collect()
    assert [(r["row_no"], r["codigo"], r["nombre"]) for r in back] == [(i + 1, *row) for i, row in enumerate(rows)]


def test_csv_columns_follow_the_header_of_each_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("codigo,Nombre\n01,Azuay\n")
    (tmp_path / "b.csv").write_text('extra, NOMBRE ,CODIGO\nx,"Loja,\nnorth",02\ny,Napo\n')
    (tmp_path / "c.csv").write_text("")
    rows = txt.scan_csv_checked(spark, f"{tmp_path}/*.csv", ["CODIGO", "NOMBRE"]).collect()
    assert sorted((r["codigo"], r["nombre"], r["row_no"]) for r in rows) == [
        ("", "Napo", 2), ("01", "Azuay", 1), ("02", "Loja,\nnorth", 1)]


def test_csv_without_a_required_column_fails_and_a_missing_one_is_empty(spark, tmp_path):
    (tmp_path / "b.csv").write_text("NOMBRE\nAzuay\n")
    with pytest.raises(ValueError, match="CODIGO"):
        txt.scan_csv_checked(spark, f"{tmp_path}/b.csv", ["CODIGO", "NOMBRE"])
    assert txt.scan_csv_checked(spark, f"{tmp_path}/c.csv", ["CODIGO", "NOMBRE"]).count() == 0


def test_doubles_are_written_without_exponent(spark):
    values = [5e-4, -1.25e-7, 1e7, 123456789012.5, -79.5, 0.0, None]
    found = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(plain_number("v")).collect()]
    assert found == ["0.0005", "-0.000000125", "10000000.0", "123456789012.5", "-79.5", "0.0", None]


def test_best_product_per_asked_city(spark):
    lines = spark.createDataFrame([(1, 1, 10, 2), (1, 1, 10, 2), (2, 1, 11, 3), (3, 2, 10, 9)],
                                  "line_id long, order_id long, product_id long, quantity long")
    products = spark.createDataFrame([(10, "pen"), (11, None)], "product_id long, description string")
    orders = spark.createDataFrame([(1, 1), (2, 2)], "order_id long, customer_id long")
    customers = spark.createDataFrame([(1, 5), (2, 6)], "customer_id long, city_id long")
    cities = spark.createDataFrame([(5, "Quito"), (6, "Loja"), (7, "Ambato")], "city_id long, name string")
    best = best_products_in_cities(lines, products, orders, customers, cities, ["QUITO", "Loja", "ambato", "QUITO"])
    assert {tuple(r) for r in best.collect()} == {
        ("QUITO", 11, None, 3), ("Loja", 10, "pen", 9), ("ambato", None, "NO HAY VENTAS", 0)}


def test_refused_steps(spark, tmp_path):
    products = spark.createDataFrame([(1, 2.5)], "product_id long, unit_price double")
    lines = spark.createDataFrame([(1, 1), (2, 9)], "line_id long, product_id long")
    with pytest.raises(Exception, match="unknown product 9"):
        snapshot_unit_price(lines, products).collect()
    members = spark.createDataFrame([("Ropa", 1), ("ROPA", 2)], "name string, category_key long")
    with pytest.raises(Exception, match="several members"):
        lookup_scalar_key(spark.createDataFrame([("ropa",)], "c string"), members, "c").collect()
    store = TableStore(spark, str(tmp_path))
    empty, some = products.where(F.lit(False)), products
    assert [load_if_empty(store, rows, "p") for rows in (empty, some, some)] == [True, True, False]
    assert store.read("p").count() == 1
