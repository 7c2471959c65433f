"""Fault injection for simulating a job crash around the publication of a release."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from submart.sinks.tables import TableSet


class Crash(Exception):
    pass


@contextmanager
def crashing(at_release: int, after_publishing: bool = False) -> Iterator[None]:
    """Raise `Crash` immediately before or after release `at_release` is published."""
    original_publish = TableSet.publish

    def publish_or_crash(table_set: TableSet, **metadata) -> None:
        should_crash = table_set.release + 1 == at_release
        if after_publishing or not should_crash:
            original_publish(table_set, **metadata)
        if should_crash:
            raise Crash

    with patch.object(TableSet, "publish", publish_or_crash):
        yield
