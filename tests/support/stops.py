"""Fault injection for interrupting a job partway through its writes."""

from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from gondola.filesystem import Folder


@contextmanager
def stopped_at_commit(number: int, after: bool = False):
    """Inject a failure just before (or ``after``) the ``number``-th table commit and assert that the block raises it."""
    original_publish = Folder.publish_text
    commit_counter = count(1)

    def publish_or_fail(*args):
        should_fail = next(commit_counter) == number
        if after or not should_fail:
            original_publish(*args)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_text", publish_or_fail)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="stopped by the test"
        ):
            yield
