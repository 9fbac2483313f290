"""Objects that a Python worker makes once and keeps between its tasks."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Hashable
from typing import Any

_PLACE = "_quire_kept_by_worker"


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """The object under ``key``, made on first use.

    Functions are sent to workers anew with every task, and their globals with them.
    A module registered with the interpreter outlives a task.
    """
    place = sys.modules.setdefault(_PLACE, types.ModuleType(_PLACE))
    objects = place.__dict__.setdefault("objects", {})
    if key not in objects:
        objects[key] = make()
    return objects[key]
