"""Recovery drills: inject a failure into a job to verify that it can be resumed on a given storage backend."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from threading import Semaphore

from tillbook.sources.lake import Lake


class _SimulatedFailure(Exception):
    pass


class _FailingLake(Lake):
    def __init__(self, lake: Lake, tables: int):
        super().__init__(lake.spark, lake.root)
        self.writes_left = Semaphore(tables)

    def write(self, *args, **options) -> None:
        if not self.writes_left.acquire(blocking=False):
            raise _SimulatedFailure
        super().write(*args, **options)


@contextmanager
def stopped_after(lake: Lake, tables: int) -> Iterator[Lake]:
    """Yield a lake with the same root that exits the ``with`` block if a job attempts more than ``tables`` writes."""
    with suppress(_SimulatedFailure):
        yield _FailingLake(lake, tables)
