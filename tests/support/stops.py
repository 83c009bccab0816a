"""Fault injection to fail a job after it writes data but before it commits."""

from contextlib import contextmanager
from itertools import count
from unittest import mock

from genoframe.sources.folders import Folder


class PlannedStop(Exception):
    """A failure injected by a test."""


@contextmanager
def stopping_at_commit(number, any_marker=False):
    """Fail the `number`-th incremental table commit, counting all markers if `any_marker`."""
    counter = count(1)
    create_marker = Folder.create_marker

    def create_marker_or_fail(folder, name):
        if (any_marker or folder.path.endswith("/applied")) and next(counter) == number:
            raise PlannedStop
        create_marker(folder, name)

    with mock.patch.object(Folder, "create_marker", create_marker_or_fail):
        yield
