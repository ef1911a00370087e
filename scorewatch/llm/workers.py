"""What a Python worker keeps between the tasks of a stage.

Workers outlive stages, so a model that one stage kept would add to the memory of the next.  Each worker holds one object.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable

_HELD: dict[Hashable, object] = {}


def held(key: Hashable, make: Callable[[], object]):
    """The object that this worker holds for `key`; made anew when the worker held another one."""
    if key not in _HELD:
        release()
        _HELD[key] = make()
    return _HELD[key]


def release() -> None:
    """Frees what the worker holds; for tasks that need none of it."""
    _HELD.clear()
