"""Running independent Spark jobs at the same time.

Writing the staged feeds, or the five warehouse tables, are independent jobs.
Submitting them from a few driver threads lets Spark's scheduler fill idle
executor slots with the next job's tasks instead of waiting for the slowest task
of each job in turn. The first failure cancels jobs not yet started and is
re-raised once the running ones finish.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait

MAX_CONCURRENT_JOBS = 4


def run_all(tasks: Mapping[str, Callable[[], object]],
            max_workers: int = MAX_CONCURRENT_JOBS) -> dict[str, object]:
    """Run the callables concurrently; return their results by name."""
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=max_workers, thread_name_prefix="feira-job") as ex:
        futures = {ex.submit(fn): name for name, fn in tasks.items()}
        done, pending = wait(futures, return_when=FIRST_EXCEPTION)
        for f in pending:
            f.cancel()
    failed = [f for f in futures if f.done() and not f.cancelled() and f.exception() is not None]
    if failed:
        raise failed[0].exception()
    return {futures[f]: f.result() for f in futures}
