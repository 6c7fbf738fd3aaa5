"""Large objects that Python workers keep from task to task."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_kept: dict[Hashable, Any] = {}


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """The object that ``make`` builds for ``key``, built once per worker.

    A worker outlives the operator that it was started for.  It keeps the
    object of one key only, so what an earlier operator left behind takes no
    memory from the next one.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]
