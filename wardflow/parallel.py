"""Run independent Spark actions side by side from one driver."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor


def run_concurrently(tasks: Mapping[str, Callable[[], object]], max_workers: int = 8) -> dict[str, object]:
    """Call each task in its own thread and return results by name.

    Spark schedules jobs submitted from several threads together, so
    independent writes (one per fact table) fill the cluster instead of
    waiting on each other's last tasks.  The first failure is raised after
    every task has finished.
    """
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        results, errors = {}, []
        for name, fut in futures.items():
            try:
                results[name] = fut.result()
            except Exception as exc:
                errors.append(exc)
    if errors:
        raise errors[0]
    return results
