"""Inject failures at commit time to test crash recovery."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from marksheet.sinks.store import Store


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_at_commit(output: str, *, after: bool = False) -> Iterator[None]:
    """Make commits to ``output`` fail just before the commit marker is written, or just after if ``after`` is set."""
    original_commit = Store.commit

    def failing_commit(store: Store, **metadata) -> None:
        if after or store.root != output:
            original_commit(store, **metadata)
        if store.root == output:
            raise Stopped

    with patch.object(Store, "commit", failing_commit):
        yield
