"""Plain files in the folder that all machines share, on any file system that pyarrow knows."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import dataset, fs
from pyspark.sql import SparkSession

from ledgerlens.sources.publish import new_location


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the session's shared folder.

    A session on one machine that has none gets a temporary one; on a cluster no such place would do.
    """
    path = new_location(spark, name)
    if path is None and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        path = new_location(spark, name)
    if path is None:
        raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
    return path


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(uri)


def open_input(uri: str) -> pa.NativeFile:
    """Open a file for reading at any position."""
    system, path = _resolve(uri)
    return system.open_input_file(path)


def stored_batches(uri: str, rows: int) -> Iterator[pa.RecordBatch]:
    """The rows of a stored Parquet table in batches of at most ``rows``, for a task that needs them all in turn."""
    system, path = _resolve(uri)
    return dataset.dataset(path, format="parquet", filesystem=system).to_batches(batch_size=rows, batch_readahead=1, fragment_readahead=1, use_threads=False)


def write_array(uri: str, values: np.ndarray) -> None:
    """Write an array in one step: a task that is tried again replaces the file, and readers never see half of it."""
    system, path = _resolve(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    partial = f"{path}.{uuid.uuid4().hex}"
    with system.open_output_stream(partial) as file:
        file.write(np.ascontiguousarray(values).tobytes())
    system.move(partial, path)


def map_array(uri: str, dtype: type) -> np.ndarray:
    """Map an array file into memory; from a remote store it is first copied to a file that vanishes with the process."""
    system, path = _resolve(uri)
    size = system.get_file_info(path).size
    if not size:
        return np.zeros(0, dtype)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    copy = tempfile.TemporaryFile()
    with system.open_input_stream(path) as file:
        while part := file.read(1 << 24):
            copy.write(part)
    copy.flush()
    return np.memmap(copy, dtype, "r")
