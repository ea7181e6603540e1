"""Find and reclaim the storage used by superseded and aborted writes.

A run deletes only its own files. Files left by earlier runs are listed, so that they can be removed
under the storage owner's retention policy.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from tillhouse.storage.files import Location, OutputFolder
from tillhouse.storage.store import Snapshot, TableStore


class Unused(NamedTuple):
    """A folder of `table` that the latest published version does not reference."""

    table: str
    path: str
    bytes: int


def unused_folders(store: TableStore) -> list[Unused]:
    """List the folders, written by any run, that the latest published version does not reference."""
    entries = Location(store.spark, f"{store.root}/[!_]*/{'[0-9a-f]' * 32}").matches()
    unused = _find_unused_paths(
        store.snapshot(), (path for path, is_folder in entries if is_folder)
    )
    return [
        Unused(table, path, Location(store.spark, path).size())
        for table, path in unused
    ]


def free_space(store: TableStore) -> list[Unused]:
    """Delete the unreferenced files written by this `store` instance and return the freed folders.

    Currently published data, external data and other writers' files are kept. Earlier versions
    become unreadable. The cleanup is safe to interrupt, and calling it again resumes it.
    """
    unused = _find_unused_paths(
        store.snapshot(),
        (Location(store.spark, path).qualified() for path in store.written),
    )
    freed = (
        Unused(table, path, OutputFolder(store.spark, path).remove())
        for table, path in unused
    )
    return [folder for folder in freed if folder.bytes]


def _find_unused_paths(
    snapshot: Snapshot, write_paths: Iterable[str]
) -> Iterator[tuple[str, str]]:
    """Yield (table name, path) for each unreferenced write path, and for unreferenced partitions of the rest."""
    spark = snapshot.spark
    used_paths = [f"{Location(spark, path).qualified()}/" for path in snapshot.paths()]

    def is_used(path: str) -> bool:
        return any(
            used_path.startswith(f"{path}/") or path.startswith(used_path)
            for used_path in used_paths
        )

    for write_path in write_paths:
        candidates = [write_path]
        if is_used(write_path):
            candidates = [
                path
                for path, _ in Location(spark, write_path).entries()
                if re.search(r"/slice=-?\d+$", path)
            ]
        yield from (
            (write_path.split("/")[-2], path)
            for path in candidates
            if not is_used(path)
        )
