"""Binary files in the shared folder, written and read by tasks."""

from __future__ import annotations

import re

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path on it; any store that Arrow reaches will do."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def create_file(folder: str, name: str):
    """A new file in ``folder`` for writing, and its URI."""
    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)
    return store.open_output_stream(f"{path}/{name}"), f"{folder}/{name}"


def read_file(uri: str):
    """An existing file for reading from start to end."""
    store, path = open_folder(uri)
    return store.open_input_stream(path)
