"""Shared helpers for the corpus operators: document keys, and Arrow utilities for passing text to UDFs.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. In every operator:

- null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD;
- a document is identified by its id and text together. Duplicate rows are therefore preserved and get the same
  result, and rows with a duplicate or null id are evaluated on their own text;
- other columns are ignored. Functions that return the documents pass them through, but overwrite any that have
  the same name as an output column;
- an empty corpus produces an empty result.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillbook.operators.sparse import sparse_join

DOCUMENT_KEY = ("doc_id", "text_hash")
# Limits memory use: UDFs need tens of bytes of working memory per byte or token in a slice.
SLICE_SIZE = 1 << 20


def document_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def select_with_key(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``DOCUMENT_KEY``, used to join results back to their documents, followed by ``columns``."""
    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), *columns)


def join_document_text(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Join materialized ``results`` to the ``text`` of their documents. Unmatched documents are not shuffled."""
    return sparse_join(
        select_with_key(documents, "text"), results, DOCUMENT_KEY, null_safe=True
    )


def filter_documents_by_keys(
    documents: DataFrame, keys: DataFrame, how: str
) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join against materialized ``keys``, keeping all columns."""
    keyed_docs = select_with_key(documents, F.struct("*").alias("document"))
    return sparse_join(
        keyed_docs, keys.select(*DOCUMENT_KEY), DOCUMENT_KEY, how, null_safe=True
    ).select("document.*")


def sliced_udf(func: Callable[..., pa.Array], result_ddl: str) -> Callable[..., Column]:
    """Create an Arrow UDF with return type ``result_ddl`` that calls ``func`` on slices of about ``SLICE_SIZE``.

    Slice size is measured on the first argument, which must contain strings or lists. A single value is never split.
    """
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0]):
                yield func(*(column[row_slice] for column in columns)).cast(arrow_type)

    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of consecutive rows, each holding about ``SLICE_SIZE`` bytes of text or list elements."""
    get_lengths = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    ends = np.cumsum(get_lengths(values).fill_null(0).to_numpy())
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(ends // SLICE_SIZE)) + 1).tolist(),
        len(values),
    ]
    return (
        slice(start, stop)
        for start, stop in zip(boundaries, boundaries[1:])
        if start < stop
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_lowercase_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the output of :func:`to_byte_buffer` with ASCII letters lowercased."""
    data, offsets = to_byte_buffer(texts)
    return np.frombuffer(data.tobytes().lower(), np.uint8), offsets


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` split at ``offsets``, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from ``values`` split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
