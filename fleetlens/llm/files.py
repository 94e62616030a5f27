"""Files that tasks write to and read from the shared folder."""

from __future__ import annotations

import uuid
from contextlib import AbstractContextManager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def create(folder: str, suffix: str) -> tuple[str, AbstractContextManager[pa.NativeFile]]:
    """A new file of this task in ``folder``: its name and an open stream.

    Every attempt at a task writes a file of its own. The rows that the attempt returns name
    it, so files of lost or repeated attempts are never read.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"
    return name, store.open_output_stream(f"{path}/{name}", compression=None)


def open_file(folder: str, name: str) -> AbstractContextManager[pa.NativeFile]:
    """A file of ``folder``, open for reads at any offset."""
    store, path = fs.FileSystem.from_uri(folder)
    return store.open_input_file(f"{path}/{name}")
