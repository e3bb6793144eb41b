"""Arrays in the shared checkpoint folder that tasks write whole and map into memory."""

from __future__ import annotations

import mmap
import os
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def shared_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of an address as Spark writes it; s3a is Hadoop's name for s3."""
    uri = uri.replace("s3a://", "s3://", 1)
    return fs.FileSystem.from_uri(uri if "://" in uri else "file://" + uri.removeprefix("file:"))


def write_array(uri: str, values: np.ndarray) -> None:
    """Write a file at once: a task that runs again replaces it by the same bytes."""
    store, path = shared_store(uri)
    store.create_dir(os.path.dirname(path))
    own = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(own) as out:
        out.write(values.tobytes())
    store.move(own, path)


def map_array(uri: str, dtype: str) -> np.ndarray:
    """Map a file into memory; from a store that can't be mapped, by way of a temporary file that has no name."""
    store, path = shared_store(uri)
    if not store.get_file_info(path).size:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with tempfile.TemporaryFile() as copy, store.open_input_stream(path) as source:
        while chunk := source.read(1 << 24):
            copy.write(chunk)
        copy.flush()
        return np.memmap(copy, dtype, "r")


def let_go(*arrays: np.ndarray) -> None:
    """Free the memory that mapped arrays take up; what is read again comes from the files."""
    for own in arrays:
        if isinstance(own.base, mmap.mmap):
            own.base.madvise(mmap.MADV_DONTNEED)


def planes(values: np.ndarray) -> bytes:
    """Bytes by significance, so that the leading bytes of sorted numbers compress to nothing."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def from_planes(data: bytes, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(dtype).ravel()
