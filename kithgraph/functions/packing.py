"""Delta and varint encoding for id arrays, which halves the shuffle size of an ascending list.

Each delta is stored as seven bits per byte, with the high bit set on its last byte. Deltas wrap on
overflow, so any 64-bit ids round-trip in any order. The UDFs are nested functions so that executors
do not need this package installed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def pack_ids(column: Column | str) -> Column:
    """Encode an array of non-null longs as binary. A null array yields null."""

    def encode_batch(lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        list_offsets = np.append(0, np.cumsum(lengths))
        ids = lists.flatten().to_numpy().view(np.uint64)
        deltas = np.diff(ids, prepend=np.uint64(0))
        list_starts = list_offsets[:-1][lengths > 0]
        deltas[list_starts] = ids[list_starts]
        widths = 1 + np.searchsorted(
            1 << np.arange(7, 64, 7, dtype=np.uint64), deltas, "right"
        )
        varint_offsets = np.append(0, np.cumsum(widths))
        shifts = 7 * (
            np.arange(varint_offsets[-1]) - np.repeat(varint_offsets[:-1], widths)
        )
        data = (np.repeat(deltas, widths) >> shifts.view(np.uint64)).astype(
            np.uint8
        ) & 127
        data[varint_offsets[1:] - 1] |= 128
        buffers = [
            None,
            pa.py_buffer(varint_offsets[list_offsets].astype(np.int32)),
            pa.py_buffer(data),
        ]
        values = pa.Array.from_buffers(pa.binary(), len(lists), buffers)
        return pc.if_else(lists.is_valid(), values, None)

    return arrow_udf(encode_batch, "binary")(column)


def unpack_ids(column: Column | str) -> Column:
    """Decode the output of :func:`pack_ids` back into an array of ids."""

    def decode_batch(values: pa.Array) -> pa.Array:
        row_offsets = np.append(
            0, np.cumsum(pc.binary_length(values).fill_null(0).to_numpy())
        )
        data = np.frombuffer(
            b"".join(values.drop_null().to_numpy(zero_copy_only=False)), np.uint8
        )
        varint_offsets = np.append(0, np.flatnonzero(data & 128) + 1)
        shifts = 7 * (
            np.arange(len(data))
            - np.repeat(varint_offsets[:-1], np.diff(varint_offsets))
        )
        prefix_sums = np.append(0, np.cumsum((data & 127).astype(np.int64) << shifts))
        list_offsets = np.searchsorted(varint_offsets, row_offsets)
        ids = prefix_sums[varint_offsets[1:]] - np.repeat(
            prefix_sums[row_offsets[:-1]], np.diff(list_offsets)
        )
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), ids, mask=values.is_null()
        )

    return arrow_udf(decode_batch, "array<long>")(column)
