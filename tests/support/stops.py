"""Stopping a job at the worst moment: after its data is written and before that is recorded."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, suppress
from itertools import count
from unittest.mock import patch

from pyspark.sql import DataFrameWriter, SparkSession

from therapyflow.sources.files import Location

WRITE_METHODS = [
    (DataFrameWriter, "parquet"),
    (Location, "move_to"),
    (Location, "write_bytes"),
    (SparkSession, "sql"),
]


class Stopped(Exception):
    pass


def fail_before_metadata_write(note_path_end: str):
    """A context in which writing the note whose path ends like this raises `Stopped`."""
    write_note = Location.write_note

    def write_or_stop(location: Location, note: dict) -> None:
        if str(location).endswith(note_path_end):
            raise Stopped(note_path_end)
        write_note(location, note)

    return patch.object(Location, "write_note", write_or_stop)


@contextmanager
def stopping_at(step: int) -> Iterator[list[str]]:
    """End the block before its nth change to files or the catalog, and list that change."""
    steps, stops = count(), []

    def guarded(change: Callable) -> Callable:
        def change_or_stop(*arguments, **options):
            if next(steps) == step:
                stops.append(change.__name__)
                raise Stopped(step)
            return change(*arguments, **options)

        return change_or_stop

    with ExitStack() as patches, suppress(Stopped):
        for owner, name in WRITE_METHODS:
            patches.enter_context(
                patch.object(owner, name, guarded(getattr(owner, name)))
            )
        yield stops
