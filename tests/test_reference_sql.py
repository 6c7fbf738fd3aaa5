"""Every query with reference SQL agrees with it on the test tables."""

import pandas as pd
import pytest

from swapyard.plans import jobs
from swapyard.plans.oracles import oracle_queries
from tests.compare import duckdb_views, mismatches, to_pandas_utc
from tests.conftest import data_dir

KEY_COLUMNS = (
    "station_id", "seq", "event_date", "topic", "hour", "day", "bms_id", "tick", "rack", "slot",
    "dcu_id", "slot_id", "phase", "kind", "start_seq", "first_seq", "second_seq", "entity", "first_at", "started_at",
)
# Rounded energy figures may differ by one unit in the last place at ties.
ROUNDED = {c: 1.5e-4 for c in ("sw_kwh", "energy_difference", "kwh", "total_kwh", "sw_added_kwh", "sw_close_kwh")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_reference_sql(spark, scale, name):
    tables = data_dir(scale)
    got = to_pandas_utc(getattr(jobs, name)(spark, tables))
    want = duckdb_views(tables).execute(oracle_queries()[name]).df()
    for c in want.columns:
        if pd.api.types.is_datetime64_any_dtype(want[c]):
            want[c] = want[c].dt.tz_localize("UTC") if want[c].dt.tz is None else want[c].dt.tz_convert("UTC")
    keys = [c for c in got.columns if c in KEY_COLUMNS]
    problems = mismatches(got, want, keys, tolerant=ROUNDED)
    assert not problems, problems[:10]
