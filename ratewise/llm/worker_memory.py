"""Large objects that a Python worker keeps from one task to the next."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_kept: dict[Hashable, Any] = {}


def release() -> None:
    """Let go of what earlier tasks have left in this worker, which may have served another job."""
    _kept.clear()
    pa.default_memory_pool().release_unused()


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """The object of that key, made unless the worker still has it. Only the last one asked for stays."""
    if key not in _kept:
        release()
        _kept[key] = make()
    return _kept[key]
