"""Dropping copies of packets from a stream, however late they come.

The state has one bit for each ``seq`` number, in packed bitmaps of 65,536
numbers of a station.  Numbers that follow each other take a fraction of a
byte each, and a busy station's packets are spread over as many tasks as they
have ranges.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

RANGE_BITS = 16
RANGE = "_range"


def first_copies(seq: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Which rows hold a number that is not ``seen`` and stands in no row
    before; marks all of them as seen."""
    at = seq & ((1 << RANGE_BITS) - 1)
    new = np.zeros(len(at), bool)
    new[np.unique(at, return_index=True)[1]] = True
    new &= ~seen[at]
    seen[at] = True
    return new


class FirstCopies(StatefulProcessor):
    """Lets each packet of a station's range through once."""

    def __init__(self, columns: list[str]):
        self._columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._seen = handle.getValueState("seen", "bits binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        if self._seen.exists():
            seen = np.unpackbits(np.frombuffer(zlib.decompress(self._seen.get()[0]), np.uint8)).astype(bool)
        else:
            seen = np.zeros(1 << RANGE_BITS, bool)
        for some in rows:
            yield some[first_copies(some["seq"].to_numpy(np.int64), seen)].assign(station_id=key[0])[self._columns]
        self._seen.update((zlib.compress(np.packbits(seen).tobytes(), 1),))

    def close(self) -> None:
        pass


def once(packets: DataFrame) -> DataFrame:
    """A stream's packets without those whose ``station_id`` and ``seq`` have
    come before, in any micro-batch and any order."""
    ranges = packets.withColumn(RANGE, F.shiftright("seq", RANGE_BITS))
    return ranges.groupBy("station_id", RANGE).transformWithStateInPandas(FirstCopies(packets.columns), packets.schema, "Append", "None")
