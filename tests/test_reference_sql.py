"""Every query with reference SQL returns the same rows as DuckDB running
that SQL over the same tables (sf0.01 and the odd table set)."""

import pytest

from crease.oracle import ORACLE_SQL, RUN_TS_SQL, TIE_PRONE_SQL
from crease.plans import jobs

from .compare import assert_same, duck

RUN_TS = "2024-07-01T06:00:00"
FOLDERS = ["sf0.01", "odd"]


ALL_SQL = {**ORACLE_SQL, **TIE_PRONE_SQL}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ALL_SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, base), duck(base, ALL_SQL[name]))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(RUN_TS_SQL))
def test_run_stamped_matches_reference_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, base, run_ts=RUN_TS), duck(base, RUN_TS_SQL[name], RUN_TS))
