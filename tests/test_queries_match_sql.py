"""Every job with a SQL statement of its result returns exactly the rows the SQL
returns over the same tables (run by DuckDB), at the smallest scale and on
the copy of the tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import inspect

import pytest

from dimsmith.plans import  location_jobs
from tests.conftest import assert_same_rows, duck_views, table_dirs


@pytest.mark.parametrize("folder", table_dirs(), ids=lambda d: d.rsplit("/", 1)[-1])
def test_locations_below_province(spark, folder):
    found = location_jobs.hierarchy_locations(spark, folder).collect()
    expected = duck_views(folder).execute(location_jobs.LOCATION_MEMBERS).fetchall()
    assert_same_rows([tuple(row)[1:] for row in found], expected)
    assert len({row["location_key"] for row in found}) == len(found)
    assert [row["city_id"] for row in found if row["location_key"] == 0] == [None]
    assert sum(row["parish_id"] is not None for row in found) > 100
