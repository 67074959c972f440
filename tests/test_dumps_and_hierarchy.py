"""SQL-dump tuples and the hierarchy codes derived from them, checked against
a plain character-by-character reading of the same dumps, on rows built here
(quotes, doubled quotes, commas and parentheses inside names, lower-case
``values``, wrong arity, a dump without VALUES) and on the test tables."""

from __future__ import annotations

import os
import re

import pytest

from dimsmith.plans import catalog, catalog_jobs
from dimsmith.plans.catalog_jobs import CANTON_DUMP, DUMP_ARITY, PARISH_DUMP, PROVINCE_DUMP
from dimsmith.sources import text as txt
from tests.conftest import assert_same_rows, table_dirs


def parse_dump(body: str) -> list[list[str]] | None:
    """All tuples after the first VALUES up to the statement's ``;``, as
    trimmed, unquoted fields; None without VALUES."""
    m = re.search(r"(?i)values", body)
    if not m:
        return None
    tuples, fields, cur = [], [], ""
    in_tuple = in_quote = False
    i = m.end()
    while i < len(body):
        ch = body[i]
        if not in_tuple:
            if ch == "(":
                in_tuple, fields, cur = True, [], ""
            elif ch == ";":
                break
        elif in_quote:
            if ch == "'" and body[i + 1: i + 2] == "'":
                cur += "''"
                i += 1
            elif ch == "'":
                in_quote = False
                cur += ch
            else:
                cur += ch
        elif ch == "'":
            in_quote = True
            cur += ch
        elif ch == ",":
            fields.append(cur)
            cur = ""
        elif ch == ")":
            fields.append(cur)
            tuples.append(fields)
            in_tuple = False
        else:
            cur += ch
        i += 1

    def unquote(f: str) -> str:
        f = f.strip(" ")
        if len(f) >= 2 and f[0] == "'" and f[-1] == "'":
            return f[1:-1].replace("''", "'")
        return f

    return [[unquote(f) for f in t] for t in tuples]


def expected_values(dumps: list[tuple[str, str, str]]) -> list[tuple]:
    out = []
    for file_name, level, body in dumps:
        tuples = parse_dump(body or "")
        for pos, fields in enumerate(tuples or [], start=1):
            if len(fields) == DUMP_ARITY.get(level):
                out.append((file_name, pos, tuple(fields)))
    return out


def pad2(n: int) -> str:
    return f"{n:02d}"


def expected_codes(dumps: list[tuple[str, str, str]]) -> tuple[list, list, list]:
    """Provinces, cantons and parishes as (seq, id, code, parent_code, name)."""
    kept = {}
    for file_name, level, body in dumps:
        kept[file_name] = [f for f in (parse_dump(body or "") or []) if len(f) == DUMP_ARITY.get(level)]
    provinces, order = {}, []
    for f in kept.get(PROVINCE_DUMP, []):
        pid = int(f[0])
        if pid not in provinces:
            order.append(pid)
        provinces[pid] = f[1]
    prov_rows = [(i, pid, pad2(pid), None, provinces[pid]) for i, pid in enumerate(order, start=1)]
    cant_rows, per_province, canton_code = [], {}, {}
    for i, f in enumerate(kept.get(CANTON_DUMP, []), start=1):
        cid, parent = int(f[0]), int(f[2])
        per_province[parent] = per_province.get(parent, 0) + 1
        code = pad2(parent) + pad2(per_province[parent])
        canton_code[cid] = code
        cant_rows.append((i, cid, code, pad2(parent), f[1]))
    par_rows, per_canton = [], {}
    for f in kept.get(PARISH_DUMP, []):
        parent = canton_code.get(int(f[2]))
        if parent is None:
            continue
        per_canton[parent] = per_canton.get(parent, 0) + 1
        par_rows.append((len(par_rows) + 1, int(f[0]), parent + pad2(per_canton[parent]), parent, f[1]))
    return prov_rows, cant_rows, par_rows


# Made-up dump text for the test: names with quotes, commas and parentheses,
# a lower-case ``values``, a tuple of the wrong arity, a repeated canton id,
# a parish under an unknown canton and a dump with no VALUES clause at all.
BUILT_DUMPS = [
    (PROVINCE_DUMP, "provinces",
     "-- header\nINSERT INTO provincia (id, nombre) values\n(1, 'Alta'),\n(2,'O''Brien, (Sur)'),\n"
     "(3, 'Tres', 9),\n(1, 'Alta Nueva'),\n( 4 ,  '  Cuatro  ' );\nINSERT INTO x VALUES (8, 'after');"),
    (CANTON_DUMP, "cantons",
     "INSERT INTO canton VALUES (10,'Uno (centro)',1),(11,'Dos, norte',1),(12,'Tres',2),"
     "(10,'Uno otra vez',2),(13,'Sin padre');"),
    (PARISH_DUMP, "parishes",
     "INSERT INTO parroquia VALUES (100,'P1',10),(101,'P2',11),(102,'P3',10),(103,'P4',99),(104,'P5',12);"),
    ("dump_vacio.sql", "parishes", "-- nothing exported\n"),
]


@pytest.fixture(scope="module")
def built(spark):
    return spark.createDataFrame(BUILT_DUMPS, "file_name string, level string, body string")


def test_scan_sql_values_on_built_dumps(built):
    got = txt.scan_sql_values(built, DUMP_ARITY).collect()
    assert_same_rows(got, expected_values(BUILT_DUMPS), "scan_sql_values")
    names = {tuple(r["fields"]) for r in got if r["file_name"] == PROVINCE_DUMP}
    # Spaces around a field go; spaces inside its quotes belong to the text.
    assert ("2", "O'Brien, (Sur)") in names and ("4", "  Cuatro  ") in names


def test_dump_without_values_is_reported(built):
    assert [r["file_name"] for r in txt.dumps_without_values(built).collect()] == ["dump_vacio.sql"]


def test_hierarchy_from_built_dumps(built):
    rows = txt.scan_sql_values(built, DUMP_ARITY)
    parts = [rows.where(rows.file_name == n) for n in (PROVINCE_DUMP, CANTON_DUMP, PARISH_DUMP)]
    provs, cants, pars = expected_codes(BUILT_DUMPS)
    got = catalog.hierarchy_from_dumps(*parts).collect()
    expected = ([("province", s, c, p, n) for s, _, c, p, n in provs]
                + [("canton", s, c, p, n) for s, _, c, p, n in cants]
                + [("parish", s, c, p, n) for s, _, c, p, n in pars])
    assert_same_rows(got, expected, "hierarchy_from_dumps")
    # The repeated canton id 10 is defined by its later tuple (second of province 2).
    assert {r["parent_code"] for r in got if r["level"] == "parish" and r["name"] in ("P1", "P3")} == {"0202"}


def _table_dumps(folder: str) -> list[tuple[str, str, str]]:
    import duckdb
    return duckdb.sql(f"SELECT file_name, level, body FROM read_parquet('{folder}/sql_dumps.parquet')").fetchall()


@pytest.mark.parametrize("folder", table_dirs(), ids=os.path.basename)
def test_scan_sql_values_on_tables(spark, folder):
    got = catalog_jobs.scan_sql_values(spark, folder).collect()
    assert_same_rows(got, expected_values(_table_dumps(folder)), "scan_sql_values")


@pytest.mark.parametrize("folder", table_dirs(), ids=os.path.basename)
def test_hierarchy_codes_on_tables(spark, folder):
    _, cants, pars = expected_codes(_table_dumps(folder))
    expected = ([("canton", s, i, c, p) for s, i, c, p, _ in cants]
                + [("parish", s, i, c, p) for s, i, c, p, _ in pars])
    assert_same_rows(catalog_jobs.hierarchy_codes(spark, folder).collect(), expected, "hierarchy_codes")


@pytest.mark.parametrize("folder", table_dirs(), ids=os.path.basename)
def test_hierarchy_from_dumps_on_tables(spark, folder):
    provs, cants, pars = expected_codes(_table_dumps(folder))
    expected = ([("province", s, c, p, n) for s, _, c, p, n in provs]
                + [("canton", s, c, p, n) for s, _, c, p, n in cants]
                + [("parish", s, c, p, n) for s, _, c, p, n in pars])
    assert_same_rows(catalog_jobs.hierarchy_from_dumps(spark, folder).collect(), expected,
                     "hierarchy_from_dumps")
