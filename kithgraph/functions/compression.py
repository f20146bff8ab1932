"""Huffman compression for sketches.

Sketches have few distinct byte values, but no runs for shuffle compression to exploit. The UDFs are
nested functions so that executors do not need this package installed.
"""

import zlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Raw Deflate with the smallest window, to avoid the per-row overhead of a header and checksum.
_RAW_DEFLATE_WBITS = -9


def deflate(column: Column | str) -> Column:
    """Compress each value of a non-null binary column with Huffman-only Deflate."""

    def compress_value(value: bytes) -> bytes:
        compressor = zlib.compressobj(
            wbits=_RAW_DEFLATE_WBITS, memLevel=5, strategy=zlib.Z_HUFFMAN_ONLY
        )
        return compressor.compress(value) + compressor.flush()

    def compress_batch(values: pa.Array) -> pa.Array:
        return pa.array(
            [compress_value(value) for value in values.to_pylist()], pa.binary()
        )

    return arrow_udf(compress_batch, "binary")(column)


def inflate_each(column: Column | str) -> Column:
    """Decompress each element in an array of values compressed by :func:`deflate`."""

    def decompress_batch(arrays: pa.Array) -> pa.Array:
        decompressed = [
            [zlib.decompress(value, _RAW_DEFLATE_WBITS) for value in array]
            for array in arrays.to_pylist()
        ]
        return pa.array(decompressed, pa.list_(pa.binary()))

    return arrow_udf(decompress_batch, "array<binary>")(column)
