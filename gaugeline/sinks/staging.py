"""Exactly-once commits of streaming micro-batches to a directory.

Spark writes each batch to a hidden staging directory. Renaming that directory to the batch number
commits it, and its files are then moved into place. A replayed batch finds the existing commit and
only moves files left behind by an interruption. There is no shared manifest, so concurrent writers
cannot lose each other's files.
"""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from gaugeline.storage import Storage, run_concurrently


class Batch(NamedTuple):
    """Identifies one micro-batch of one stream across restarts."""

    stream: str
    number: int


# Commit directory of the last batch written by this process, per stream and output.
_own_last_batch: dict[str, str] = {}


def new_staging_path(path: str) -> str:
    """Return a unique staging path that is hidden from readers of ``path``."""
    return f"{path}/_drafts/{uuid.uuid4().hex}"


def deliver(
    storage: Storage, path: str, stage_files: Callable[[], str], batch: Batch | None
) -> None:
    """Commit the output of ``stage_files`` to ``path``, unless the batch is already committed."""
    if batch is None:
        staging_path = stage_files()
        move_contents(storage, staging_path, path)
        storage.remove(staging_path)
        return

    commits_dir = f"{path}/_batches/{batch.stream}"
    batch_name = f"{batch.number:012d}"
    if (storage.last_name(commits_dir) or "") < batch_name:
        storage.rename(stage_files(), f"{commits_dir}/{batch_name}")
        if commits_dir in _own_last_batch:
            storage.remove(_own_last_batch[commits_dir])
        _own_last_batch[commits_dir] = f"{commits_dir}/{batch_name}"
    move_contents(storage, f"{commits_dir}/{batch_name}", path)


def move_contents(storage: Storage, source: str, target: str) -> None:
    """Recursively merge non-hidden files into ``target``. Rerun to resume an interrupted move."""

    def move_entry(name: str) -> None:
        try:
            storage.rename(f"{source}/{name}", f"{target}/{name}")
        except FileExistsError:
            # File names are unique, so an existing file was already moved by a concurrent caller.
            if storage.is_folder(f"{source}/{name}"):
                move_contents(storage, f"{source}/{name}", f"{target}/{name}")

    run_concurrently(move_entry, storage.names(source, "[^_.]*"))
