"""Direct file I/O from tasks, for formats that have no Spark data source."""

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import Protocol

import pyarrow as pa

from tarnflow.sources.objects import resolve_arrow_path


def open_for_reading(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve_arrow_path(location)
    return filesystem.open_input_file(path)


class RangeReader(Protocol):
    """Reads ``length`` bytes from a file, starting at ``offset``."""

    def __call__(self, location: str, offset: int, length: int) -> bytes: ...


@contextmanager
def range_reader() -> Iterator[RangeReader]:
    """Yield a reader that keeps the most recent file open, for requests grouped by file."""
    open_files: dict[str, pa.NativeFile] = {}
    with ExitStack() as stack:

        def read_range(location: str, offset: int, length: int) -> bytes:
            if location not in open_files:
                stack.close()
                open_files.clear()
                open_files[location] = stack.enter_context(open_for_reading(location))
            return open_files[location].read_at(length, offset)

        yield read_range


class AtomicFileWriter:
    """Writes to a hidden temporary file and renames it to its content hash on completion.

    A failed task therefore leaves no visible partial file, and a retried task can never write
    different bytes to a filename whose offsets have already been recorded.
    """

    def __init__(self, folder: str) -> None:
        self.size = 0
        self._folder = folder
        self._digest = hashlib.sha256()
        self._system, self._path = resolve_arrow_path(folder)
        self._system.create_dir(self._path)
        self._hidden = f"{self._path}/.{uuid.uuid4().hex}.tmp"
        self._stream = self._system.open_output_stream(
            self._hidden, None, buffer_size=2**20
        )

    def append(self, content: bytes) -> tuple[int, int]:
        """Append ``content`` and return its offset and length."""
        self._stream.write(content)
        self._digest.update(content)
        self.size += len(content)
        return self.size - len(content), len(content)

    def finish(self, suffix: str) -> str:
        """Close the file, move it to its final name, and return its location."""
        self._stream.close()
        filename = self._digest.hexdigest()[:32] + suffix
        self._system.move(self._hidden, f"{self._path}/{filename}")
        return f"{self._folder}/{filename}"
