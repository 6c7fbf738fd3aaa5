"""Per-station folds run inside ``applyInPandasWithState``.

Each function takes one station's new rows of a micro-batch (any order, may
repeat) and the station's state as a dict, and returns the output rows and
the new state.  They are plain pandas/numpy so they can be tested without a
stream.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

NO_TIME = np.iinfo(np.int64).min


def in_landing_order(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows by ``seq``, without copies of each other.  A packet that lands
    behind those of an earlier call is kept."""
    return rows.sort_values("seq", kind="stable").drop_duplicates("seq").reset_index(drop=True)


def newest_seq(rows: pd.DataFrame, last_seq: int | None) -> int:
    """The highest ``seq`` folded so far."""
    return max(int(rows["seq"].iloc[-1]), NO_TIME if last_seq is None else last_seq)


GATED_STATE = ("last_seq", "max_meter_t", "has_last", "last_t", "last_p", "total_wus")


def gated_initial() -> dict:
    """State of a station before its first packet."""
    return {"last_seq": None, "max_meter_t": NO_TIME, "has_last": False, "last_t": 0, "last_p": 0.0, "total_wus": 0.0}


def fold_gated(rows: pd.DataFrame, state: dict, max_gap_us: int) -> tuple[pd.DataFrame, dict]:
    """Gated integration in landing order.

    ``rows`` has ``seq``, ``t_us`` (receipt time), ``is_meter`` and
    ``power_w`` (NaN when unusable).  A meter packet is late when its time is
    below the newest earlier meter packet's, or when it lands after packets
    of a higher ``seq`` were folded; late and unusable packets get
    NULL results and leave the integration state alone.  Adds ``late`` and
    ``total_wus`` (running total in W x us, NaN where NULL).
    """
    rows = in_landing_order(rows)
    n = len(rows)
    if n == 0:
        return rows.assign(late=pd.Series(dtype=bool), total_wus=pd.Series(dtype=float)), state
    t = rows["t_us"].to_numpy(dtype=np.int64)
    p = rows["power_w"].to_numpy(dtype=float)
    meter = rows["is_meter"].to_numpy(dtype=bool)
    tm = np.where(meter, t, NO_TIME)
    highs = np.maximum.accumulate(np.concatenate([[state["max_meter_t"]], tm]))
    before = highs[:-1]
    behind = np.zeros(n, bool) if state["last_seq"] is None else rows["seq"].to_numpy() < state["last_seq"]
    late = meter & ((t < before) | behind)
    usable = meter & ~late & ~np.isnan(p)
    total = np.full(n, np.nan)
    new_state = dict(state)
    new_state["last_seq"] = newest_seq(rows, state["last_seq"])
    new_state["max_meter_t"] = int(highs[-1])
    idx = np.flatnonzero(usable)
    if len(idx):
        tu, pu = t[idx], p[idx]
        prev_t = np.concatenate([[state["last_t"]], tu[:-1]])
        prev_p = np.concatenate([[state["last_p"]], pu[:-1]])
        has_prev = np.concatenate([[state["has_last"]], np.ones(len(idx) - 1, dtype=bool)])
        dt = tu - prev_t
        ok = has_prev & (dt > 0) & (dt < max_gap_us)
        inc = np.where(ok, prev_p * dt.astype(float), 0.0)
        run = state["total_wus"] + np.cumsum(inc)
        total[idx] = run
        new_state.update(has_last=True, last_t=int(tu[-1]), last_p=float(pu[-1]), total_wus=float(run[-1]))
    return rows.assign(late=late, total_wus=total), new_state


UPTIME_STATE = ("last_seq", "uptime")


def uptime_initial() -> dict:
    """State of a station before its first packet: uptime 0."""
    return {"last_seq": None, "uptime": 0}


def fold_uptime(rows: pd.DataFrame, state: dict) -> tuple[pd.DataFrame, dict]:
    """Uptime in force for each packet in landing order.

    ``rows`` has ``seq`` and ``set_uptime``: on heartbeats the uptime they
    set, NaN on heartbeats that leave it unchanged and on other packets.
    Adds ``uptime_s``, the uptime in force at each packet (the state's value
    until the first setting heartbeat).
    """
    rows = in_landing_order(rows)
    if len(rows) == 0:
        return rows.assign(uptime_s=pd.Series(dtype="int64")), state
    sets = pd.Series(rows["set_uptime"].to_numpy(dtype=float))
    if state["last_seq"] is not None:
        # A heartbeat that lands behind later packets no longer sets the uptime.
        sets = sets.mask(rows["seq"] < state["last_seq"])
    filled = sets.ffill().fillna(float(state["uptime"])).to_numpy()
    new_state = {"last_seq": newest_seq(rows, state["last_seq"]), "uptime": int(filled[-1])}
    return rows.assign(uptime_s=filled.astype(np.int64)), new_state


COUNTER_STATE = ("last_seq", "received", "accepted", "rejected", "last_t")


def counters_initial() -> dict:
    """Counters of a station before its first packet."""
    return {"last_seq": None, "received": 0, "accepted": 0, "rejected": 0, "last_t": NO_TIME}


def fold_counters(rows: pd.DataFrame, state: dict) -> dict:
    """Ingest counters: ``rows`` has ``seq``, ``t_us``, ``inside`` (under the
    subscription) and ``accepted``."""
    rows = in_landing_order(rows)
    if len(rows) == 0:
        return state
    inside = rows["inside"].to_numpy(dtype=bool)
    acc = rows["accepted"].to_numpy(dtype=bool)
    return {
        "last_seq": newest_seq(rows, state["last_seq"]),
        "received": state["received"] + len(rows),
        "accepted": state["accepted"] + int((inside & acc).sum()),
        "rejected": state["rejected"] + int((inside & ~acc).sum()),
        "last_t": max(state["last_t"], int(rows["t_us"].max())),
    }


WATCH_STATE = ("packets", "last_t", "reported")


def watchdog_initial() -> dict:
    """Watchdog state of a station before its first packet."""
    return {"packets": 0, "last_t": NO_TIME, "reported": 0}


def fold_watchdog(rows: pd.DataFrame, state: dict, now_us: int) -> tuple[dict, dict]:
    """One watchdog report of a station at processing time ``now_us``: the
    cumulative packet count, the newest receipt time and whether the count
    did not move since the previous report.  ``rows`` are the station's new
    packets since the last report (possibly none)."""
    packets = state["packets"] + len(rows)
    last_t = max(state["last_t"], int(rows["t_us"].max())) if len(rows) else state["last_t"]
    report = {
        "packets": packets,
        "last_t": None if last_t == NO_TIME else last_t,
        "now_us": now_us,
        "stalled": packets == state["reported"],
    }
    return report, {"packets": packets, "last_t": last_t, "reported": packets}
