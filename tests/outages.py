"""Fault injection helpers that simulate a job crashing at a chosen point."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from patronage.sources import storage


@contextmanager
def outage_before_writing(fragment: str, skip: int = 0) -> Iterator[None]:
    """Fail marker or metadata writes whose path contains ``fragment``; assert the block raises.

    The first ``skip`` matching writes succeed.
    """
    write_text = storage.write_text
    match_counter = itertools.count()

    def write_or_fail(spark, path, text=""):
        if fragment in path and next(match_counter) >= skip:
            raise OSError("staged outage")
        write_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="staged outage"
    ):
        patch.setattr(storage, "write_text", write_or_fail)
        yield
