"""Every query with reference SQL matches DuckDB on the sf0.01 and odd data sets."""

from __future__ import annotations

import pytest

from strata.oracles import ORACLES
from strata import streaming
from strata.plans import (dimensions, extracts, gold, neighbours, prices, replay, reports, spelling, timeline, warehouse,
                          wells)
from tests.compare import assert_same_rows, duck

MODULES = [wells, extracts, prices, gold, reports, dimensions, warehouse, replay, streaming, spelling, timeline, neighbours]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, data_root, name, dataset):
    data_dir = f"{data_root}/{dataset}"
    result = job(name)(spark, data_dir)
    cols, rows = duck(data_dir, ORACLES[name])
    assert_same_rows(result.columns, result.collect(), cols, rows, name)
