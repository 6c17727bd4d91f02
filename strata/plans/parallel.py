"""Running independent Spark jobs side by side.

Spark accepts jobs from several driver threads at once and schedules their stages
together, which keeps the cluster busy when each job alone is small. Used only for
steps that share no output.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_all(tasks: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Run every task in its own thread and return their results by name; the first error is raised."""
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
