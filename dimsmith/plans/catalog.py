"""Geographic catalogs: the numbered city catalog built from gazetteer lines,
and the province > canton > parish hierarchy built from SQL dumps or from
hierarchy CSV rows.

The hierarchy has a fixed size (thousands of rows), so its sibling and level
numbering uses windows.  The gazetteer grows with its input files, so its
lines are filtered and de-duplicated with grouped aggregates and the city
catalog is numbered with the distributed :func:`dense_ids`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.functions import pad_number
from dimsmith.operators.clean import (
    city_dedup_key,
    dedup_keep_first,
    dedup_keep_last,
    filter_populated_places,
    parse_coordinates,
    strip_values,
)
from dimsmith.operators.joins import lookup_with_fallback
from dimsmith.operators.keys import continue_keys, dense_ids
from dimsmith.sources.text import scan_code_lookup, scan_gazetteer

# Country prefix of province codes in the gazetteer lookup.
DEFAULT_COUNTRY = "QZ"
CITY_COLUMNS = ["city_id", "name", "province", "latitude", "longitude", "time_zone"]


def city_order(df: DataFrame) -> list:
    """Catalog order: province (NULL as '') then name, by code point."""
    return [F.coalesce(F.col("province"), F.lit("")), F.col("name")]


def populated_places(lines: DataFrame, code_lines: DataFrame,
                     country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Populated places of raw gazetteer lines with province names resolved
    through the code lookup and coordinates parsed."""
    places = filter_populated_places(scan_gazetteer(lines))
    lookup = scan_code_lookup(code_lines).select("code", "name")
    places = lookup_with_fallback(places, lookup, country)
    return parse_coordinates(places)


def catalog_candidates(lines: DataFrame, code_lines: DataFrame,
                       country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Unique cities of the gazetteer (first line per name and province, in
    file order), not yet numbered."""
    places = populated_places(lines, code_lines, country)
    unique = dedup_keep_first(places, city_dedup_key(), ["file_name", "line_no"])
    return unique.select("name", "province", "latitude", "longitude", "time_zone")


def build_city_catalog(lines: DataFrame, code_lines: DataFrame,
                       country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The city catalog numbered 1..n in catalog order."""
    unique = catalog_candidates(lines, code_lines, country)
    return dense_ids(unique, city_order(unique), id_col="city_id").select(*CITY_COLUMNS)


def refresh_city_catalog(current: DataFrame, lines: DataFrame, code_lines: DataFrame,
                         country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Refresh a catalog from new gazetteer input without moving ids.

    Cities are matched on (lower-cased name, lower-cased province, NULL as
    ''); a match keeps its id and takes the refreshed attributes; new cities
    get ids above the largest existing one in catalog order; cities missing
    from the new input stay unchanged.
    """
    fresh = catalog_candidates(lines, code_lines, country)
    ck = [k.alias(f"_m{i}") for i, k in enumerate(city_dedup_key())]
    cur = current.select("city_id", *ck)
    new = fresh.select("*", *ck)
    matched = (new.join(cur, ["_m0", "_m1"], "inner").select(*CITY_COLUMNS))
    unmatched_old = current.join(new.select("_m0", "_m1"),
                                 [F.lower("name") == F.col("_m0"),
                                  F.coalesce(F.lower("province"), F.lit("")) == F.col("_m1")],
                                 "left_anti").select(*CITY_COLUMNS)
    added = new.join(cur, ["_m0", "_m1"], "left_anti").drop("_m0", "_m1")
    added = continue_keys(added, current, "city_id", city_order(added)).select(*CITY_COLUMNS)
    return matched.unionByName(unmatched_old).unionByName(added)


# --- hierarchy from SQL dumps ---------------------------------------------

def _tuples(rows: DataFrame) -> DataFrame:
    return rows.select("pos", F.col("fields")[0].cast("long").alias("id"),
                       F.col("fields")[1].alias("name"),
                       F.get(F.col("fields"), 2).cast("long").alias("parent"))


def canton_codes(canton_rows: DataFrame) -> DataFrame:
    """Every canton tuple in order with its positional code: the province
    id padded to two digits, plus the canton's running count within that
    province, padded to two digits (100 and more stay whole)."""
    t = _tuples(canton_rows)
    w = Window.partitionBy("parent").orderBy("pos")
    parent_code = pad_number("parent")
    return t.select("pos", "id", "name", parent_code.alias("parent_code"),
                    F.concat(parent_code, pad_number(F.row_number().over(w))).alias("code"))


def parish_codes(parish_rows: DataFrame, cantons: DataFrame) -> DataFrame:
    """Parish tuples whose canton id is known, with the canton's code as
    parent code and a running count within that canton code.  For a canton
    id defined twice, the later tuple's code counts."""
    latest = dedup_keep_last(cantons.select("id", "code", "pos"), "id", "code", "pos")
    parents = F.broadcast(latest.select(F.col("id").alias("_cid"), F.col("code").alias("parent_code")))
    t = _tuples(parish_rows).join(parents, F.col("parent") == F.col("_cid")).drop("_cid")
    w = Window.partitionBy("parent_code").orderBy("pos")
    return t.select("pos", "id", "name", "parent_code",
                    F.concat(F.col("parent_code"), pad_number(F.row_number().over(w))).alias("code"))


def _numbered(df: DataFrame, level: str) -> DataFrame:
    return dense_ids(df, "pos", id_col="seq", small=True).withColumn("level", F.lit(level))


def hierarchy_codes(canton_rows: DataFrame, parish_rows: DataFrame) -> DataFrame:
    """Positional canton and parish codes: ``level, pos, id, code,
    parent_code`` with ``pos`` 1-based within the level."""
    cantons = canton_codes(canton_rows)
    parishes = parish_codes(parish_rows, cantons)
    out = _numbered(cantons, "canton").unionByName(_numbered(parishes, "parish"))
    return out.select("level", F.col("seq").alias("pos"), "id", "code", "parent_code")


def hierarchy_from_dumps(province_rows: DataFrame, canton_rows: DataFrame,
                         parish_rows: DataFrame) -> DataFrame:
    """Coded hierarchy rows from dump tuples: ``level, seq, code,
    parent_code, name``.

    Provinces: one per id with its last name, in first-appearance order,
    coded by the id padded to two digits.  Cantons and parishes as in
    :func:`hierarchy_codes`.
    """
    t = _tuples(province_rows)
    provinces = dedup_keep_last(t.select("id", "name", "pos"), "id", "name", "pos")
    provinces = provinces.select("pos", pad_number("id").alias("code"),
                                 F.lit(None).cast("string").alias("parent_code"), "name")
    cantons = canton_codes(canton_rows)
    parishes = parish_codes(parish_rows, cantons)
    cols = ["pos", "code", "parent_code", "name"]
    out = (_numbered(provinces.select(*cols), "province")
           .unionByName(_numbered(cantons.select(*cols), "canton"))
           .unionByName(_numbered(parishes.select(*cols), "parish")))
    return out.select("level", "seq", "code", "parent_code", "name")


# --- hierarchy from CSV rows ----------------------------------------------

def _clean_level(rows: DataFrame, value_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Strip values; split into rows with code and name, and rejects."""
    s = strip_values(rows, value_cols)
    ok = (F.col("code") != "") & (F.col("name") != "")
    rejects = s.where(~ok).withColumn("reason", F.lit("blank code or name"))
    return s.where(ok), rejects


def _first_per_code(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    first = F.row_number().over(Window.partitionBy("code").orderBy("pos"))
    ranked = rows.withColumn("_r", first)
    rejects = ranked.where("_r > 1").drop("_r").withColumn("reason", F.lit("repeated code"))
    return ranked.where("_r = 1").drop("_r"), rejects


def _number_level(rows: DataFrame, id_col: str) -> DataFrame:
    return dense_ids(rows, [F.col("code"), F.col("pos")], id_col=id_col, small=True)


def build_hierarchy(province_rows: DataFrame, canton_rows: DataFrame,
                    parish_rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Keyed, linked province, canton and parish tables from raw CSV rows.

    Values are stripped (NULL as ''); rows with a blank code or name, rows
    whose parent code is not a kept parent, and later repeats of a code are
    rejected.  Each level is numbered 1..n by code, then position.  Returns
    ``(provinces, cantons, parishes, rejects)``.
    """
    prov, rej_p = _clean_level(province_rows, ["code", "name"])
    prov, rep_p = _first_per_code(prov)
    provinces = _number_level(prov, "province_id").select("province_id", "code", "name", "pos")

    cant, rej_c = _clean_level(canton_rows, ["code", "province_code", "name"])
    pk = F.broadcast(provinces.select(F.col("code").alias("province_code"), "province_id"))
    orphan_c = cant.join(pk, "province_code", "left_anti").withColumn("reason", F.lit("unknown parent code"))
    cant, rep_c = _first_per_code(cant.join(pk, "province_code"))
    cantons = _number_level(cant, "canton_id").select("canton_id", "province_id", "code", "name", "pos")

    par, rej_r = _clean_level(parish_rows, ["code", "canton_code", "name"])
    ck = F.broadcast(cantons.select(F.col("code").alias("canton_code"), "canton_id"))
    orphan_r = par.join(ck, "canton_code", "left_anti").withColumn("reason", F.lit("unknown parent code"))
    par, rep_r = _first_per_code(par.join(ck, "canton_code"))
    parishes = (_number_level(par, "parish_id")
                .select("parish_id", "canton_id", "code", "name", F.lit(None).cast("string").alias("kind"),
                        "pos"))

    def rej(df: DataFrame, level: str) -> DataFrame:
        return df.select(F.lit(level).alias("level"), "pos", "code", "name", "reason")

    rejects = (rej(rej_p, "province").unionByName(rej(rep_p, "province"))
               .unionByName(rej(rej_c, "canton")).unionByName(rej(orphan_c, "canton"))
               .unionByName(rej(rep_c, "canton"))
               .unionByName(rej(rej_r, "parish")).unionByName(rej(orphan_r, "parish"))
               .unionByName(rej(rep_r, "parish")))
    return provinces, cantons, parishes, rejects


def hierarchy_rows(provinces: DataFrame, cantons: DataFrame, parishes: DataFrame) -> DataFrame:
    """The three levels as ``level, id, parent_id, code, name``."""
    return (provinces.select(F.lit("province").alias("level"), F.col("province_id").alias("id"),
                             F.lit(None).cast("long").alias("parent_id"), "code", "name")
            .unionByName(cantons.select(F.lit("canton").alias("level"), F.col("canton_id").alias("id"),
                                        F.col("province_id").alias("parent_id"), "code", "name"))
            .unionByName(parishes.select(F.lit("parish").alias("level"), F.col("parish_id").alias("id"),
                                         F.col("canton_id").alias("parent_id"), "code", "name")))
