"""Double-stored meter packets agree with a brute-force pairing in Python."""

import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from swapyard.plans import jobs
from tests.conftest import data_dir

DROPPED = {"sw_calculated_energy", "energy_difference", "sw_energy", "sw"}


def _num(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pairs_match_brute_force(spark, scale):
    rows = pq.read_table(os.path.join(data_dir(scale), "telemetry_history.parquet")).to_pylist()
    by_station = defaultdict(list)
    for r in rows:
        if r["topic"] == "SMN/EDU":
            doc = json.loads(r["payload"])
            body = {k: v for k, v in doc.items() if k not in DROPPED}
            by_station[r["station_id"]].append((r["created_at"], r["seq"], body, _num(doc.get("sw_calculated_energy"))))
    want = set()
    for station, items in by_station.items():
        items.sort(key=lambda x: x[0])
        for i, a in enumerate(items):
            for b in items[i + 1 :]:
                if (b[0] - a[0]).total_seconds() > 1:
                    break
                if a[2] == b[2]:
                    first, second = (a, b) if a[1] < b[1] else (b, a)
                    want.add((station, first[1], second[1], first[3], second[3]))
    got = [(r.station_id, r.first_seq, r.second_seq, r.first_sw, r.second_sw) for r in jobs.double_stored_packets(spark, data_dir(scale)).collect()]
    assert len(got) == len(set(got))
    got = set(got)
    assert got == want
