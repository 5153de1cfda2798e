"""Inject a failure at a chosen step of a job to simulate a machine crash."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

CRASH_MESSAGE = "crash made up for the test"


@contextmanager
def crashing(owner: object, step: str, *, after: bool = False) -> Iterator[None]:
    """Raise before (or ``after``) the first call to ``owner.step`` and assert the block fails."""
    original = getattr(owner, step)

    def crash(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise RuntimeError(CRASH_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=CRASH_MESSAGE
    ):
        patch.setattr(owner, step, crash)
        yield
