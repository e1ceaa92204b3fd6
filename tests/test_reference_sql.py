"""Each query with an exact answer equals its independent SQL statement, row for row."""

from __future__ import annotations

import pytest

from rosterline.plans import loads, queries
from rosterline.plans.reference_sql import REFERENCE_SQL, UNORDERED_ARRAY_SQL, candidates_sql

from conftest import as_bag, bag_of_sorted_arrays, data_dir, duckdb_rows

QUERIES = {
    **{name: getattr(queries, name) for name in REFERENCE_SQL if hasattr(queries, name)},
    "validate_load_control": loads.validate_load_control_query,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = QUERIES[name](spark, folder)
    cols, expected = duckdb_rows(folder, REFERENCE_SQL[name])
    assert df.columns == cols
    got = as_bag(df.collect())
    want = as_bag(expected)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(UNORDERED_ARRAY_SQL))
def test_bundle_matches_reference_sql_up_to_array_order(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(queries, name)(spark, folder)
    cols, expected = duckdb_rows(folder, UNORDERED_ARRAY_SQL[name])
    assert df.columns == cols
    arrays = [i for i, f in enumerate(df.schema.fields) if f.dataType.typeName() == "array"]
    got = bag_of_sorted_arrays(df.collect(), arrays)
    want = bag_of_sorted_arrays(expected, arrays)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("country,level,category,multiple,period", [
    (1, 5, "ACTIVES", False, 0), (1, 5, "ORDERS", True, 0), (4, 3, "RESELLER", False, 1),
    (4, 3, "BIRTHDAY", False, 3), (1, 5, "BEGINNINGSCOMPLETE", True, 1),
])
def test_candidates_for_other_parameters(spark, country, level, category, multiple, period):
    folder = data_dir("sf0.01")
    df = queries.candidates(spark, folder, country=country, category=category, multiple=multiple,
                            period=period)
    cols, expected = duckdb_rows(folder, candidates_sql(country, level, category, multiple, period))
    assert df.columns == cols
    assert expected
    assert as_bag(df.collect()) == as_bag(expected)
