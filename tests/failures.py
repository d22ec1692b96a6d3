"""Fault injection helpers that fail a job at a chosen point."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

from flightmart.scratch import scratch_scope
from flightmart.streaming import batches


class InjectedFailure(Exception):
    """Raised deliberately by a test to simulate a failure."""


@contextmanager
def stopped_at(
    owner, name: str, when: Callable[..., bool] = lambda *args: True
) -> Iterator[None]:
    """Patch ``owner.name`` to raise on arguments matching ``when``, and assert the block fails."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise InjectedFailure("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, inject_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def stopped_before_batch_commit() -> Iterator[None]:
    """Inject and expect a failure after the next batch is written but before Spark commits it."""

    @contextmanager
    def failing_scratch_scope() -> Iterator[None]:
        with scratch_scope():
            yield
        raise InjectedFailure("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(batches, "scratch_scope", failing_scratch_scope)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
