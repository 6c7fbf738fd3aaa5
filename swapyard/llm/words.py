"""Splitting many texts into words at once, on their bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are split at once, unless one text alone is longer.
AT_ONCE = 8 << 20
LOWER = bytes(range(256)).lower()


def byte_table(codes: bytes) -> np.ndarray:
    """Which of all bytes are among ``codes``."""
    table = np.zeros(256, bool)
    table[list(codes)] = True
    return table


def bounded(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about ``AT_ONCE`` bytes of text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = done = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(ends, done + AT_ONCE, "right")))
        yield batch.slice(first, last - first)
        first, done = last, ends[last - 1]


class Words:
    """The words of some texts, in a row: ``rows`` (the text that each is
    from), ``codes`` and the ``distinct`` words that the codes count up.
    A-Z are lower-cased; a null text has no words.

    Words end at bytes of ``spaces`` and ``breaks``; ``pieces`` numbers the
    runs of words without a break or the end of a text between them.
    """

    def __init__(self, texts: pa.Array, spaces: np.ndarray, breaks: np.ndarray | None = None):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        inside = ~(ends_words := spaces if breaks is None else spaces | breaks)[raw]
        edges = np.zeros(len(raw) + 1, bool)
        edges[offsets] = True
        before, after = np.append(False, inside), np.append(inside, False)
        starts = np.flatnonzero(after & (edges | ~before))
        ends = np.flatnonzero(before & (edges | ~after))
        self.rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
        joined = raw.tobytes().translate(LOWER, np.flatnonzero(ends_words).astype(np.uint8).tobytes())
        sizes = np.append(0, np.cumsum(ends - starts))
        coded = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(sizes), pa.py_buffer(joined)).dictionary_encode()
        self.distinct, self.codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        if breaks is not None:
            borders = np.zeros(len(starts) + 1, np.int32)
            borders[np.searchsorted(starts, np.append(np.flatnonzero(breaks[raw]), offsets))] = 1
            self.pieces = np.cumsum(borders[:-1])
