"""Memory-mapped storage for arrays that grow with the corpus.

A broadcast variable is copied into every executor's heap and again into each of its Python workers. The pages of a
memory-mapped file are shared by all processes on a node, and the OS evicts unused pages under memory pressure.
"""

from __future__ import annotations

import math
import mmap
import os
import pickle
import tempfile
from functools import cached_property
from typing import Generic, TypeVar
from uuid import uuid4

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

Value = TypeVar("Value")

ALIGNMENT = 64


def zeros_on_disk(shape: tuple[int, ...], dtype: type) -> np.ndarray:
    """Return a writable zero-filled array backed by an anonymous temporary file that lives as long as the array."""
    with tempfile.TemporaryFile() as file:
        file.truncate(max(math.prod(shape) * np.dtype(dtype).itemsize, 1))
        return np.ndarray(shape, dtype, mmap.mmap(file.fileno(), 0))


class MemoryMappedValue(Generic[Value]):
    """A snapshot of a value shared with tasks. The arrays in ``value`` are read-only views of one memory-mapped file.

    The file is written to ``shared_dir``, which must be mounted at the same path on every node. If none is given,
    Spark distributes the file to each executor's local disk, where it remains until the application ends.
    """

    def __init__(self, spark: SparkSession, value: Value, shared_dir: str | None):
        buffers: list[pickle.PickleBuffer] = []
        self._outline = pickle.dumps(value, 5, buffer_callback=buffers.append)
        self._mounted = shared_dir
        self._name = f"{uuid4().hex}.arrays"
        self._spans = []
        path = os.path.join(
            shared_dir or tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()),
            self._name,
        )
        with open(path, "xb") as file:
            for content in map(pickle.PickleBuffer.raw, buffers):
                self._spans.append(slice(file.tell(), file.tell() + len(content)))
                file.writelines([content, bytes(-len(content) % ALIGNMENT)])
            # An empty file cannot be memory-mapped.
            file.write(b"\0")
        if not shared_dir:
            spark.sparkContext.addFile(path)

    @cached_property
    def value(self) -> Value:
        with open(
            os.path.join(self._mounted or SparkFiles.getRootDirectory(), self._name),
            "rb",
        ) as file:
            content = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
        return pickle.loads(
            self._outline, buffers=[content[span] for span in self._spans]
        )
