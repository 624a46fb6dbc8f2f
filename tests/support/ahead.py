"""Run the slow part of many tests concurrently while reporting each result separately.

On small tables, query planning dominates a Spark job's runtime, so several jobs can run at once.
"""

import inspect
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from functools import partial

import pytest

from fleetgauge.sources.editions import OutputFolder

WORKERS = 5
_LONG_LIVED_FIXTURES = (
    "small_dir",
    "medium_dir",
    "awkward_dir",
    "empty_dir",
    "piece_model",
    "byte_ranks",
)


@contextmanager
def _submit_all(calls: Mapping[str, Callable]) -> Iterator[dict[str, Future]]:
    pool = ThreadPoolExecutor(WORKERS)
    try:
        yield {test_id: pool.submit(call) for test_id, call in calls.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def _tests_using_fixture(request: pytest.FixtureRequest) -> list[pytest.Item]:
    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    return [test for test in module_tests if request.fixturename in test.fixturenames]


def run_in_background(request: pytest.FixtureRequest, func: Callable):
    """Call ``func`` with the parameters of every selected test that uses the calling fixture."""
    return _submit_all(
        {
            t.nodeid: partial(func, **t.callspec.params)
            for t in _tests_using_fixture(request)
        }
    )


def run_tests_concurrently(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> dict:
    """Run a module's Spark tests concurrently, each with its own session and temp directory.

    Tests that need an unsupported fixture, such as ``monkeypatch``, are left to run serially.
    """
    calls = {}
    for test in _tests_using_fixture(request):
        arg_names = list(inspect.signature(test.function).parameters)
        arg_values = dict(test.callspec.params) if hasattr(test, "callspec") else {}
        if "spark" in arg_names and {*arg_names} <= {
            *arg_values,
            *_LONG_LIVED_FIXTURES,
            "spark",
            "tmp_path",
            "output",
        }:
            spark = request.getfixturevalue("spark").newSession()
            tmp_path = tmp_path_factory.mktemp("test")
            arg_values |= {"spark": spark, "tmp_path": tmp_path}
            arg_values |= {
                name: request.getfixturevalue(name)
                for name in _LONG_LIVED_FIXTURES
                if name in arg_names
            }
            arg_values["output"] = OutputFolder(spark, f"{tmp_path}/out")
            if "input_dir" in arg_values:
                arg_values["input_dir"] = request.getfixturevalue(
                    arg_values["input_dir"]
                )
            calls[test.nodeid] = partial(
                test.function, *(arg_values[name] for name in arg_names)
            )
    with _submit_all(calls) as futures:
        wait(futures.values())
    return futures
