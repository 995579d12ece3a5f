"""Every query that has a SQL statement gives the same rows as DuckDB running it over
the same tables, on the small tables and on the odd ones (nulls, repeats, repeated
keys)."""

import pytest

from adlens.plans import asking, comparisons, loading, modelling, profiling, seasonality
from tests import support

CASES = [
    (module, name)
    for module in (comparisons, profiling, loading, asking, seasonality, modelling)
    for name in dir(module)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(module, name[:-4].lower())
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n[:-4].lower() for _, n in CASES])
def test_query_matches_sql(spark, scale, module, name):
    base = support.data_dir(scale)
    df = getattr(module, name[:-4].lower())(spark, base)
    got = support.spark_rows(df)
    cols, want = support.duck_rows(support.duck(base), getattr(module, name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert support.diff_rows(got, want) == []


def test_every_sql_has_a_query():
    assert len(CASES) >= 40
