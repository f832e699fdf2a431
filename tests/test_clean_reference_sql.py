"""The clean log and the message reports against DuckDB statements of them."""

from __future__ import annotations

import pytest

from dealflow import jobs
from dealflow.model import CLEAN_COLUMNS
from dealflow.operators import clean
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows, table_dir

WITHOUT_LOAD_TIME = [c for c in CLEAN_COLUMNS if c != "_ingested_at"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_log_matches_reference_sql(spark, folder):
    root = table_dir(folder)
    got = spark_rows(jobs.rebuild_clean_log(spark, root).select(*WITHOUT_LOAD_TIME))
    con = duck(root)
    want = duck_rows(con, f"SELECT {', '.join(WITHOUT_LOAD_TIME)} FROM ({clean.CLEAN_LOG_SQL})")
    assert_same_rows(got, want)
