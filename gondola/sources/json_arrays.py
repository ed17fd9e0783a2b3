"""Chunked reader for arbitrarily large files that each contain a single JSON array.

Spark's JSON readers load such a file as one value and fail above a size limit. Here a task streams the file through
the standard library decoder, which validates each element and finds its end offset. Only that step is sequential:
elements are kept as raw JSON strings so they can be repartitioned and parsed in parallel.
"""

import io
import json
import re
import sys
from collections import deque
from collections.abc import Callable, Iterator
from functools import cache, partial
from typing import TextIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from gondola.sources.listing import open_folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHARACTERS_PER_READ = 2**20
CHARACTERS_PER_RUN = 2**16
_RUNS_PER_BATCH = 64

_RUNS = pa.schema(
    {"list_no": pa.int32(), "first_pos": pa.int64(), "elements": pa.list_(pa.string())}
)
_WHITE_SPACE = re.compile(r"[ \t\n\r]*")
# A decode result or error this close to the end of the buffer may come from a truncated token, e.g. "1." or "tru".
_LOOK_AHEAD = 16


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


class _JsonStreamReader:
    """Buffered JSON reader that consumes one delimiter or value at a time. Raises ValueError on malformed input."""

    def __init__(self, stream: TextIO):
        self._stream = stream
        self._text = ""
        self._at = 0
        self._has_more = True
        self._decode = json.JSONDecoder(
            parse_int=str, parse_float=str, parse_constant=_reject_constant
        ).raw_decode

    def _read_on(self) -> None:
        """Refill the buffer, at least doubling the unconsumed text so that any value decodes in linear time."""
        remaining = self._text[self._at :]
        new_text = self._stream.read(max(CHARACTERS_PER_READ, len(remaining)))
        self._text, self._at, self._has_more = remaining + new_text, 0, bool(new_text)

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or an empty string at EOF."""
        while (start := _WHITE_SPACE.match(self._text, self._at).end()) == len(
            self._text
        ) and self._has_more:
            self._at = start
            self._read_on()
        self._at = start
        return self._text[start : start + 1]

    def sign(self, *expected: str) -> str:
        """Consume and return the next delimiter, which must be one of ``expected``."""
        if (char := self.peek()) not in expected:
            raise ValueError(f"Expected one of {expected}")
        self._at += 1
        return char

    def value(self) -> str:
        """Consume the next value and return its raw JSON text."""
        self.peek()
        while True:
            try:
                _, end = self._decode(self._text, self._at)
                if end + _LOOK_AHEAD < len(self._text) or not self._has_more:
                    start, self._at = self._at, end
                    return self._text[start:end]
            except json.JSONDecodeError as exc:
                maybe_truncated = exc.pos + _LOOK_AHEAD >= len(
                    self._text
                ) or exc.msg.startswith("Unterminated string")
                if not (maybe_truncated and self._has_more):
                    raise
            self._read_on()

    def members(self, open_char: str, close_char: str) -> Iterator[None]:
        """Iterate over an array or object, yielding before each member. The caller must consume the member."""
        self.sign(open_char)
        if self.peek() != close_char:
            yield
        while self.sign(",", close_char) == ",":
            yield


def _iter_arrays(reader: _JsonStreamReader, key: str) -> Iterator[Iterator[str] | None]:
    """Yield an element iterator for a top-level array, or for each occurrence of ``key`` in a top-level object.

    Yields None when the value of ``key`` is not an array.
    """

    def iter_elements() -> Iterator[str]:
        return (reader.value() for _ in reader.members("[", "]"))

    if reader.peek() == "{":
        for _ in reader.members("{", "}"):
            if reader.peek() != '"':
                raise ValueError("Expected a key")
            field_name = json.loads(reader.value())
            reader.sign(":")
            elements = iter_elements() if reader.peek() == "[" else None
            if field_name == key:
                yield elements
            if elements:
                deque(elements, maxlen=0)
            else:
                reader.value()
    else:
        yield iter_elements()
    reader.sign("")


def iter_array_chunks(
    open_file: Callable[[], io.IOBase], key: str
) -> Iterator[tuple[int | None, int, list[str] | None]]:
    """Yield the (list_no, first_pos, elements) rows of ``split_json_arrays`` for a single file."""
    active_list_no, offset, chunk = None, 0, []
    try:
        with io.TextIOWrapper(open_file(), "utf-8", newline="") as stream:
            for list_no, elements in enumerate(
                _iter_arrays(_JsonStreamReader(stream), key)
            ):
                active_list_no, offset, chunk, chunk_size = (
                    list_no if elements else None,
                    0,
                    [],
                    0,
                )
                for element in elements or ():
                    chunk.append(element)
                    if (chunk_size := chunk_size + len(element)) >= CHARACTERS_PER_RUN:
                        yield list_no, offset, chunk
                        offset, chunk, chunk_size = offset + len(chunk), [], 0
                if chunk:
                    yield list_no, offset, chunk
                    offset, chunk = offset + len(chunk), []
    except (ValueError, RecursionError, FileNotFoundError, PermissionError):
        if chunk:
            yield active_list_no, offset, chunk
        active_list_no = None
    yield active_list_no, offset, None


def split_json_arrays(
    files: DataFrame, key: str, with_elements: bool = True
) -> DataFrame:
    """Split each file's JSON array, either top-level or under ``key`` of a top-level object, into chunks.

    Input rows provide either the file's ``content`` or its ``path`` relative to ``folder``. The ``content`` and
    ``folder`` columns are dropped and all others are passed through. Each chunk of about 64 KB becomes one row with
    ``elements`` (raw JSON strings), ``first_pos`` (the index of the first element) and ``list_no`` (the index of the
    array, since an object may contain duplicate keys).

    A parse error may only surface at the end of a file, so every file also gets one trailer row with null
    ``elements``. Its ``list_no`` identifies the array to use and its ``first_pos`` is that array's length. Its
    ``list_no`` is null if the file is missing, is not valid UTF-8 JSON or has no matching array. If ``with_elements``
    is False, only trailer rows are returned.
    """
    passthrough_schema = files.drop("content", "folder").schema

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_open_folder = cache(open_folder)

        def open_file(batch: pa.RecordBatch, row_index: int) -> pa.NativeFile:
            if "content" in batch.column_names:
                return pa.BufferReader(batch["content"][row_index].as_buffer() or b"")
            filesystem, root = cached_open_folder(batch["folder"][row_index].as_py())
            return filesystem.open_input_stream(
                f"{root}/{batch['path'][row_index]}", compression=None
            )

        def build_output_batch(
            batch: pa.RecordBatch, chunks: list[tuple]
        ) -> pa.RecordBatch:
            row_indices, *columns = zip(*chunks, strict=True)
            chunk_arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(columns, _RUNS.types, strict=True)
            ]
            passthrough = batch.select(passthrough_schema.names).take(list(row_indices))
            return pa.record_batch(
                [*passthrough.columns, *chunk_arrays],
                [*passthrough_schema.names, *_RUNS.names],
            )

        for batch in batches:
            chunks = []
            for row_index in range(len(batch)):
                for chunk in iter_array_chunks(
                    partial(open_file, batch, row_index), key
                ):
                    if with_elements or chunk[-1] is None:
                        chunks.append((row_index, *chunk))
                    if len(chunks) == _RUNS_PER_BATCH:
                        yield build_output_batch(batch, chunks)
                        chunks = []
            if chunks:
                yield build_output_batch(batch, chunks)

    return files.mapInArrow(
        split_partition, StructType([*passthrough_schema, *from_arrow_schema(_RUNS)])
    )
