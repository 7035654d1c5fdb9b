"""Files in the shared folder, written and read from inside tasks.

Paths are URIs as Spark names them (``file:/x``, ``hdfs://...``, ``s3://...``)
or absolute local paths; pyarrow opens them, so executors need no mounted disk.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:") :]
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(uri: str) -> Iterator:
    """A binary stream whose file appears under ``uri`` only once it is complete.

    A task that dies leaves at most a ``.part`` file that nobody reads; its
    next attempt replaces the finished file by one with the same content.
    """
    store, path = _open(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part, compression=None) as stream:
        yield stream
    store.move(part, path)


def open_file(uri: str):
    """The file as a seekable binary stream."""
    store, path = _open(uri)
    return store.open_input_file(path)
