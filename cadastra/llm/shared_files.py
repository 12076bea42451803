"""Binary files in the folder that driver and executors share.

Written straight from tasks.  A file's name holds the task attempt that wrote it, and
only the attempts whose rows Spark keeps are read again, so retried or duplicated
attempts do no harm.
"""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark import TaskContext


def attempt_name(stem: str) -> str:
    """A name for a file of this task attempt, in the order of partitions."""
    task = TaskContext.get()
    return f"{stem}-{task.partitionId():06d}-{task.taskAttemptId()}"


def create(folder: str, name: str):
    """A new binary file for writing, in any store that pyarrow knows."""
    store, path = fs.FileSystem.from_uri(f"{_uri(folder)}/{name}")
    if isinstance(store, fs.LocalFileSystem):
        store.create_dir(os.path.dirname(path))
    return store.open_output_stream(path, compression=None)


@contextmanager
def local_path(folder: str, name: str) -> Iterator[str]:
    """A path by which this machine can map the file into memory: the file itself, or a
    copy that is removed at the end if the store isn't a mounted folder."""
    store, path = fs.FileSystem.from_uri(f"{_uri(folder)}/{name}")
    if isinstance(store, fs.LocalFileSystem):
        yield path
        return
    with tempfile.NamedTemporaryFile() as copy:
        with store.open_input_stream(path, compression=None) as source:
            shutil.copyfileobj(source, copy)
        copy.flush()
        yield copy.name


def _uri(folder: str) -> str:
    """Hadoop writes local paths as 'file:/a'; pyarrow wants 'file:///a'."""
    if folder.startswith("file:"):
        return "file://" + folder.removeprefix("file:").removeprefix("//")
    return folder if "://" in folder else f"file://{os.path.abspath(folder)}"
