"""What a Python worker keeps between tasks.

Spark reuses workers, so a tokenizer or a table of known words need not be built for each
task. All operators of a session share the workers; each keeps one object at most, or the
caches of earlier jobs would add up.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable

import pyarrow as pa

_kept: dict[Hashable, object] = {}


def keep_in_worker(key: Hashable, make: Callable[[], object]):
    """What ``make`` returns for ``key``, kept until a task asks for something else."""
    if key not in _kept:
        free_worker()
        _kept[key] = make()
    return _kept[key]


def free_worker() -> None:
    """Let go of what earlier tasks have left in this worker."""
    _kept.clear()
    pa.default_memory_pool().release_unused()
