"""Executor-side Python helpers for work Spark has no built-in functions for: HTTP, ZIP and raw file I/O."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import ledgerlake

# Serialize the few functions that tasks call by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(ledgerlake)

_BYTES_PER_BATCH = 16 * 1024 * 1024
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class TaskFolder:
    """Executor-side access to a folder on shared storage, identified by its fully qualified path.

    Files are written to a hidden temporary path and then renamed, so readers never see partial files
    and task retries are safe.
    """

    def __init__(self, qualified_path: str):
        self._address = qualified_path
        self._connection = None

    def write(self, path: str, chunks: Iterable[bytes]) -> int:
        """Write ``chunks`` to a path relative to the folder, overwriting any existing file, and return its size."""
        if {"", ".", ".."} & set(path.split("/")):
            raise ValueError(f"not a path inside {self._address}: {path}")
        file_system, base_path = self._connect()
        folder = f"{base_path}/{path}".rpartition("/")[0]
        temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
        file_system.create_dir(folder)
        with file_system.open_output_stream(temp_path, compression=None) as output:
            size = sum(map(output.write, chunks))
        file_system.move(temp_path, f"{base_path}/{path}")
        return size

    def open(self, path: str) -> BinaryIO:
        """Open a file for random-access reading."""
        file_system, base_path = self._connect()
        return file_system.open_input_file(f"{base_path}/{path}")

    def size_of(self, path: str) -> int | None:
        """Return a file's size in bytes, or None if it doesn't exist."""
        file_system, base_path = self._connect()
        return file_system.get_file_info(f"{base_path}/{path}").size

    def _connect(self) -> tuple[fs.FileSystem, str]:
        if self._connection is None:
            scheme, _, location = self._address.partition(":")
            uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
            self._connection = fs.FileSystem.from_uri(uri)
        return self._connection


def iter_chunks(stream: BinaryIO) -> Iterator[bytes]:
    """Iterate over the rest of a stream in 1 MiB chunks."""
    return iter(lambda: stream.read(2**20), b"")


def flat_map(
    rows: DataFrame,
    function: Callable[..., Iterable[tuple]],
    arguments: Sequence[str],
    returns: str,
) -> DataFrame:
    """Call ``function`` with each row's ``arguments`` columns and emit one row per tuple it yields.

    The columns in the ``returns`` schema replace the argument columns; all other columns pass through.
    Results are flushed as soon as they fill a batch, so a task never buffers its entire output in memory.
    """
    passthrough_schema = StructType(
        [field for field in rows.schema if field.name not in arguments]
    )
    result_schema = StructType.fromDDL(returns)
    output_schema = StructType(passthrough_schema.fields + result_schema.fields)
    result_type = to_arrow_type(result_schema)

    def build_output_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        columns = [batch[name].take(row_indices) for name in passthrough_schema.names]
        return pa.RecordBatch.from_arrays(
            columns + pa.array(results, result_type).flatten(), output_schema.names
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, results, buffered_bytes = [], [], 0
            for index, values in enumerate(zip(*(batch[name] for name in arguments))):
                for result in function(*(value.as_py() for value in values)):
                    row_indices.append(index)
                    results.append(result)
                    buffered_bytes += sum(
                        len(value) for value in result if isinstance(value, bytes)
                    )
                    if buffered_bytes >= _BYTES_PER_BATCH:
                        yield build_output_batch(batch, row_indices, results)
                        row_indices, results, buffered_bytes = [], [], 0
            if results:
                yield build_output_batch(batch, row_indices, results)

    return rows.mapInArrow(process_batches, output_schema)
