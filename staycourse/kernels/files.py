"""Files that tasks read or write themselves, on any file system that PyArrow supports."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

BUFFER_BYTES = 1 << 20


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """The file system of a path as Hadoop spells it, without escapes, and the path within it."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), ":/@"))


def open_input_stream(path: str) -> pa.NativeFile:
    """A file's bytes as a stream."""
    files, name = _resolve_filesystem(path)
    return files.open_input_stream(name, compression=None)


def can_open(path: str) -> bool:
    """Whether PyArrow finds a file. It knows fewer file systems than Hadoop does."""
    try:
        open_input_stream(path).close()
    except (OSError, pa.ArrowException):
        return False
    return True


@contextmanager
def published(path: str) -> Iterator[pa.NativeFile]:
    """A stream to a file that gets its name only once it is whole.

    A task that fails leaves a hidden draft at most, and one that runs again replaces its own file.
    """
    files, target = _resolve_filesystem(path)
    folder, _, name = target.rpartition("/")
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    files.create_dir(folder)
    with files.open_output_stream(
        draft, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    files.move(draft, target)
