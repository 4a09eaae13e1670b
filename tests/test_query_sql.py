"""Each job that has a SQL statement beside its code gives the same rows as that SQL."""

import importlib
import pkgutil

import pytest

import placetier.plans as plans
from placetier.plans import query_sql, query_sql_names

from .helpers import assert_same_rows


def runner(name: str):
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"placetier.plans.{info.name}")
        fn = getattr(module, f"run_{name}", None)
        if fn is not None:
            return fn
    raise LookupError(name)


#: Jobs that end with the rows of another job's statement.
SAME_ROWS = {
    "export_provider_map_csv": "provider_map",
    "materialize_provider_map": "provider_map",
    "publish_layer_views": "provider_map",
    "restart_daily_refresh": "daily_refresh",
    "seed_providers_if_absent": "canonical_providers",
}


@pytest.mark.parametrize("name", query_sql_names())
def test_matches_sql_sf0001(spark, sf0001, name):
    assert_same_rows(runner(name)(spark, sf0001), query_sql(name), sf0001)


@pytest.mark.parametrize("name", query_sql_names())
def test_matches_sql_odd(spark, odd_dir, name):
    assert_same_rows(runner(name)(spark, odd_dir), query_sql(name), odd_dir)
