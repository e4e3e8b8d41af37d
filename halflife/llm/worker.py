"""Objects that outlive a task."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable
from types import ModuleType
from typing import TypeVar

T = TypeVar("T")
_STORE = "halflife_worker_store"


def kept(key: Hashable, make: Callable[[], T]) -> T:
    """What ``make`` gives, made once in each Python worker and then kept for its later tasks.

    Spark unpacks a task's functions anew each time, and module variables with them; the
    interpreter's own table of modules stays. Keep only what has a bounded size.
    """
    store = sys.modules.setdefault(_STORE, ModuleType(_STORE)).__dict__
    if key not in store:
        store[key] = make()
    return store[key]
