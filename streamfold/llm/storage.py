"""Files that tasks write themselves, in the shared folder of the cluster.

Paths may name any store that ``pyarrow.fs`` knows.  A file appears under its
name only when it is whole: it is written under a temporary name and then moved,
so a task that runs again after a lost executor replaces it by the same content.
"""

from __future__ import annotations

import json
import uuid
from contextlib import contextmanager

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The store of a folder and the folder's path in it."""
    return fs.FileSystem.from_uri(uri)


@contextmanager
def whole_file(folder: str, name: str):
    """A stream for ``folder/name`` that gets its name once the block ends well."""
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    temporary = f"{path}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(temporary, compression=None) as stream:
        yield stream
    store.move(temporary, f"{path}/{name}")


def write_manifest(folder: str, content: dict) -> None:
    """Commit a folder: readers use the files that its manifest lists and no others."""
    with whole_file(folder, "manifest.json") as stream:
        stream.write(json.dumps(content, sort_keys=True).encode())


def read_manifest(folder: str) -> dict:
    store, path = open_store(folder)
    with store.open_input_stream(f"{path}/manifest.json", compression=None) as stream:
        return json.loads(stream.read())
