"""Fault injection helpers that interrupt a job after each step that modifies a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock

from forcelake import storage
from forcelake.sinks.table import PartitionedTable


class Stopped(Exception):
    pass


@contextmanager
def stop_after(n_steps: int) -> Iterator[None]:
    """Raise :class:`Stopped` after ``n_steps`` data or marker writes have completed."""
    step_counter = count(1)

    def inject_fault(func: Callable) -> Callable:
        def wrapper(*args, **kwargs):
            result = func(*args, **kwargs)
            if next(step_counter) == n_steps:
                raise Stopped
            return result

        return wrapper

    with (
        mock.patch.object(storage, "write_text", inject_fault(storage.write_text)),
        mock.patch.object(storage, "create_once", inject_fault(storage.create_once)),
        mock.patch.object(storage, "move_files", inject_fault(storage.move_files)),
        mock.patch.object(
            PartitionedTable, "_save", inject_fault(PartitionedTable._save)
        ),
    ):
        yield


def interrupt_at_each_step(
    table_factory: Callable[[int], PartitionedTable],
    job: Callable[[PartitionedTable], object],
) -> Iterator[PartitionedTable]:
    """For each write step, run ``job`` on a fresh table, interrupt it after that step and yield the table."""
    for n_steps in count(1):
        table = table_factory(n_steps)
        try:
            with stop_after(n_steps):
                job(table)
        except Stopped:
            yield table
        else:
            assert n_steps > 2, "the job made too few changes to be stopped in between"
            return
