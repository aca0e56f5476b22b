"""Run the cases of a slow test concurrently to save time, as small Spark jobs are mostly idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_MAX_WORKERS = 4


def submit_for_selected_tests(
    request: pytest.FixtureRequest, run_case: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``run_case`` for each selected test that uses the calling fixture.

    Each call receives the test's ``name`` parameter. Yield the futures keyed by that name.
    """
    dependent_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    names = [test.callspec.params["name"] for test in dependent_tests]
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        yield {name: pool.submit(run_case, name) for name in names}
        pool.shutdown(cancel_futures=True)
