"""Lossless serialization of rows to and from compressed Arrow IPC streams (packs).

Quantized or half-precision vectors have few distinct values. Parquet dictionary-encodes these, which is more
compact than byte-level compression alone. Packs use the same encoding so that they are no larger than their source.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

MAX_DICTIONARY_SIZE = 2**16


def serialize_rows(table: pa.Table) -> bytes:
    """Serialize a non-empty table to a compressed Arrow IPC stream."""
    batch = pa.record_batch(
        [column.combine_chunks() for column in table.columns], schema=table.schema
    )
    encoded = _convert_list_elements(batch, pa.types.is_float32, _dictionary_encode)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, encoded.schema, options=options) as writer:
        writer.write_batch(encoded)
    return sink.getvalue().to_pybytes()


def deserialize_batches(packs: pa.Array) -> Iterator[pa.RecordBatch]:
    """Yield the record batches of each pack in order, skipping null packs."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for pack in packs:
        if pack.is_valid:
            for batch in pa.ipc.open_stream(pack.as_buffer(), options=options):
                yield _convert_list_elements(
                    batch, pa.types.is_dictionary, pa.DictionaryArray.dictionary_decode
                )


def _dictionary_encode(elements: pa.Array) -> pa.Array:
    """Dictionary-encode floats with 1- or 2-byte indices, or return them unchanged if cardinality is too high.

    A prefix of the values is checked first as a cheap cardinality estimate.
    """
    bits = elements.view(pa.int32())
    if 2 * len(bits[:MAX_DICTIONARY_SIZE].unique()) >= len(bits[:MAX_DICTIONARY_SIZE]):
        return elements
    encoded = bits.dictionary_encode()
    if not 0 < len(encoded.dictionary) <= MAX_DICTIONARY_SIZE:
        return elements
    index_type = pa.from_numpy_dtype(np.min_scalar_type(len(encoded.dictionary) - 1))
    return pa.DictionaryArray.from_arrays(
        encoded.indices.cast(index_type), encoded.dictionary.view(elements.type)
    )


def _convert_list_elements(
    batch: pa.RecordBatch,
    type_predicate: Callable[[pa.DataType], bool],
    convert: Callable[[pa.Array], pa.Array],
) -> pa.RecordBatch:
    """Apply ``convert`` to the elements of each list column whose element type satisfies ``type_predicate``."""
    for index, (field, column) in enumerate(zip(batch.schema, batch.columns)):
        if pa.types.is_list(field.type) and type_predicate(field.type.value_type):
            elements = convert(column.flatten())
            offsets = pa.array(
                np.append(0, np.cumsum(column.value_lengths().fill_null(0))), pa.int32()
            )
            list_type = pa.list_(field.type.value_field.with_type(elements.type))
            converted = pa.ListArray.from_arrays(
                offsets, elements, list_type, mask=column.is_null()
            )
            batch = batch.set_column(index, field.with_type(list_type), converted)
    return batch
