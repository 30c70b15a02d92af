"""Files that tasks write and read beside Spark's own tables."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyarrow import NativeFile, fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path there.

    Local files are memory-mapped when read. The folder must be one that all
    executors share.
    """
    system, path = fs.FileSystem.from_uri(uri)
    if isinstance(system, fs.LocalFileSystem):
        system = fs.LocalFileSystem(use_mmap=True)
    return system, path.rstrip("/")


@contextlib.contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, NativeFile]]:
    """A new file's name and stream. No two attempts of a task share a name.

    Readers take the names from the table that the writing job returns, so what
    a lost or repeated attempt leaves behind is never read. An attempt that
    fails removes its own file.
    """
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    try:
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            yield name, out
    except BaseException:
        with contextlib.suppress(OSError):
            system.delete_file(f"{path}/{name}")
        raise
