"""Files that tasks write and read themselves, on any file system that PyArrow knows."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

from numeraire.locations import Location


def require_empty_folder(folder: Location) -> None:
    """Files of an earlier write would mix with the new ones."""
    if folder.children():
        raise FileExistsError(f"{folder} is not empty")


def task_file_name(extension: str) -> str:
    """The same for every attempt at the running task."""
    return f"part-{TaskContext.get().partitionId():07d}.{extension}"


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """A file that gets its name only once it is complete. A repeated task replaces it whole."""
    files, path = _resolve_filesystem(uri)
    folder = posixpath.dirname(path)
    files.create_dir(folder)
    unfinished = f"{folder}/_attempt-{uuid.uuid4().hex}"
    stream = files.open_output_stream(unfinished, buffer_size=2**20)
    try:
        with stream:
            yield stream
    except BaseException:
        files.delete_file(unfinished)
        raise
    files.move(unfinished, path)


def open_file(uri: str) -> pa.NativeFile:
    """For reading byte ranges with ``read_at``."""
    files, path = _resolve_filesystem(uri)
    return files.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
