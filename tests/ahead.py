"""Run the cases of a parametrized test concurrently.

A job on small tables leaves most cores idle, so running several takes little longer than one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

_MAX_CONCURRENCY = 4


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, case: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``case`` with the parameters of each selected test that uses the calling fixture."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(_MAX_CONCURRENCY)
    try:
        yield {test.nodeid: pool.submit(case, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)
