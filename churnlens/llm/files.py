"""Binary files that tasks write to and read from the shared folder.

Every attempt of a task writes files of its own names. The rows that name them
are stored by Spark, which keeps those of one successful attempt only, so a
file left by a lost executor is never read.
"""

from __future__ import annotations

import posixpath
import uuid

import pyarrow as pa
from pyarrow import fs


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file in ``folder`` (any location that pyarrow can write to), and its path."""
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return posixpath.join(folder, name), system.open_output_stream(posixpath.join(root, name), compression=None)


def open_file(path: str) -> pa.NativeFile:
    """A stored file, for reading from any place."""
    system, name = fs.FileSystem.from_uri(path)
    return system.open_input_file(name)
