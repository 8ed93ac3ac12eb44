"""Each library query against the reference SQL that states its result."""

import os

import pytest

from compare import assert_same, duck_connection
from tessera.plans import documents, films, quality, shop, visits, warehouse
from tessera.plans import sql as shop_sql
from tessera.plans.misc_sql import REFERENCE_SQL as MISC
from tessera.plans.visits_sql import REFERENCE_SQL as VISITS
from tessera.plans.warehouse_sql import REFERENCE_SQL as WAREHOUSE
from tessera.streaming import intake

QUERIES = {name: getattr(shop, name) for name in shop_sql.available()}
QUERIES.update({name: (visits.clean_visits_query if name == "clean_visits" else getattr(visits, name))
                for name in VISITS})
QUERIES.update({name: getattr(warehouse, name) for name in WAREHOUSE})
for module in (quality, films, documents,):
    QUERIES.update({name: getattr(module, name) for name in MISC if hasattr(module, name)})
QUERIES["intake_stream"] = intake.intake_stream
SQL = {name: shop_sql.load(name) for name in shop_sql.available()} | VISITS | WAREHOUSE | MISC


@pytest.fixture(scope="module", params=["odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck_connection(folder)


def test_every_reference_has_a_query():
    assert set(SQL) <= set(QUERIES)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference(spark, folder, con, name):
    assert_same(QUERIES[name](spark, folder), con, SQL[name])
