"""Token ids in raw binary shards, with constant-time access by document id.

A store is a directory containing:

- ``shard-*.bin``: raw little-endian unsigned token ids, in ascending order of ``doc_id``.
- ``index-*.bin``: one file per hash partition of the keys, holding the pilots of a minimal perfect
  hash followed by one ``INDEX_RECORD_DTYPE`` record per slot. Each record's fingerprint is used to
  reject keys that are not in the store.
- ``keys``: a Parquet table of the stored document ids and their row counts.
- ``ambiguous``: a Parquet table of the locations of rows with a null or duplicate id.
- ``manifest.json``: the file names. It is written last and commits the store.

Each task attempt writes to a unique file name, and the manifest lists only the output of attempts
that Spark accepted, so failed or duplicate attempts cannot corrupt a store.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterator
from itertools import chain, groupby
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit, pmod, xxhash64
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from kithgraph.llm import batches, perfect_hash
from kithgraph.llm.batches import text_of
from kithgraph.llm.sharding import KeyHistogram, range_index, stored_size
from kithgraph.llm.word_cache import CHUNK_BYTES, WordCache, concatenate_words
from kithgraph.sources import files
from kithgraph.sources.scratch import Saved, materialize_with_stats

INDEX_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<u4"), ("offset", "<u8"), ("length", "<u8")]
)
LOCATION_COLUMNS = ["shard", "offset", "length"]
LOCATION_SCHEMA = "doc_id long, shard long, offset long, length long"

# Shards only need to be roughly balanced, so a boundary may be off by this fraction of a shard.
SHARD_TOLERANCE = 0.05


def _open(qualified_path: str, mode: str) -> pa.NativeFile:
    """Open a qualified Hadoop path. It is not URL-encoded, so only the scheme and host are parsed."""
    scheme, _, path = qualified_path.partition(":")
    if scheme == "file":
        filesystem = fs.LocalFileSystem()
    else:
        host, _, path = path.removeprefix("//").partition("/")
        filesystem, root = fs.FileSystem.from_uri(
            f"{scheme.replace('s3a', 's3')}://{host}/"
        )
        path = f"{root.rstrip('/')}/{path}"
    if mode == "r":
        return filesystem.open_input_file(path)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path)


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, skip: int = 0
) -> np.ndarray:
    """Read ``count`` items from index ``start`` of an array stored at byte offset ``skip``."""
    position = skip + int(start) * dtype.itemsize
    return np.frombuffer(
        file.read_at(int(count) * dtype.itemsize, position), dtype, int(count)
    )


def _index_partition(num_partitions: int) -> Column:
    return pmod(xxhash64("doc_id"), lit(num_partitions)).alias("part")


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether tokens reproduce the input bytes and never cross a ByteLevel regex split."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _build_encoder(
    tokenizer_json: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that encodes texts into flat token ids and per-text bounds.

    Plain byte-level tokenizers already split by word, so their encodings are cached per word.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            tokenizer.encode_batch_fast([t], add_special_tokens=False)[0].ids
            for t in texts
        ]
        return np.fromiter(chain(*ids), np.int32), batches.lengths_to_bounds(
            list(map(len, ids))
        )

    if not _is_plain_byte_level(tokenizer):
        return lambda texts: encode(texts.to_pylist())
    vocabulary = tokenizer.get_vocab()
    token_byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_words(words: pa.Array) -> pa.Array:
        """Encode words together to amortize call overhead, then split the ids by byte offset."""
        ids, _ = encode(concatenate_words(words))
        bounds = np.searchsorted(
            batches.lengths_to_bounds(token_byte_lengths[ids]),
            batches.flat_bytes(words)[1],
        )
        return batches.binaries(ids, bounds)

    return WordCache(encode_words)


def _write_shards(
    sorted_docs: DataFrame,
    store_dir: str,
    tokenizer_json: str,
    id_type: str,
    end_id: int,
) -> DataFrame:
    """Tokenize each shard's sorted texts, stream them to its file, and return document locations."""

    def write_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in groupby(
            record_batches, lambda batch: batch["shard"][0].as_py()
        ):
            encode = _build_encoder(tokenizer_json)
            tokens_written = 0
            filename = f"shard-{shard:06d}-{uuid4().hex}.bin"
            with _open(f"{store_dir}/{filename}", "w") as file:
                for batch in shard_batches:
                    for chunk in batches.iter_chunks(
                        batches.flat_bytes(batch["text"])[1], CHUNK_BYTES
                    ):
                        ids, bounds = encode(batch["text"][chunk])
                        file.write(np.insert(ids, bounds[1:], end_id).astype(id_type))
                        lengths = np.diff(bounds) + 1
                        yield pa.record_batch(
                            {
                                "doc_id": batch["doc_id"][chunk],
                                "shard": np.full(len(lengths), shard, np.int64),
                                "offset": tokens_written
                                + batches.lengths_to_bounds(lengths)[:-1],
                                "length": lengths,
                                "file": [filename] * len(lengths),
                            }
                        )
                        tokens_written += lengths.sum()

    batches.set_default_arrow_batch_size(sorted_docs.sparkSession)
    return sorted_docs.mapInArrow(write_partition, f"{LOCATION_SCHEMA}, file string")


def _write_index(
    key_locations: DataFrame, store_dir: str, num_partitions: int
) -> DataFrame:
    """Build a minimal perfect hash for each index partition and write its pilots and records."""

    def write_partition(partition: pa.Table) -> pa.Table:
        num_keys = len(partition)
        fingerprints = perfect_hash.compute_fingerprints(partition["doc_id"].to_numpy())
        pilots = perfect_hash.find_pilots(fingerprints)
        slots = perfect_hash.slot_indices(
            fingerprints,
            pilots[perfect_hash.bucket_indices(fingerprints, num_keys)],
            num_keys,
        )
        records = np.zeros(num_keys, INDEX_RECORD_DTYPE)
        records["fingerprint"][slots] = fingerprints
        for field in LOCATION_COLUMNS:
            records[field][slots] = partition[field].to_numpy()
        partition_id = partition["part"][0].as_py()
        filename = f"index-{partition_id:06d}-{uuid4().hex}.bin"
        with _open(f"{store_dir}/{filename}", "w") as file:
            file.write(pilots.tobytes() + records.tobytes())
        return pa.table(
            {"part": [partition_id], "file": [filename], "keys": [num_keys]}
        )

    by_partition = key_locations.select("*", _index_partition(num_partitions)).groupBy(
        "part"
    )
    return by_partition.applyInArrow(
        write_partition, "part long, file string, keys long"
    )


def _write_keys(locations: DataFrame, store_dir: str) -> Saved:
    """Write the ``keys`` and ``ambiguous`` tables, and return the location of each key's rows."""
    range_aggs = F.min("offset").alias("offset"), F.sum("length").alias("length")
    keyed_locations = locations.filter("doc_id IS NOT NULL")
    key_locations = materialize_with_stats(
        keyed_locations.groupBy("doc_id", "shard").agg(
            *range_aggs, F.count("*").alias("rows")
        )
    )
    key_locations.rows.select("doc_id", "rows").write.parquet(f"{store_dir}/keys")
    duplicates = keyed_locations.join(
        materialize_with_stats(key_locations.rows.filter("rows > 1")).lookup,
        "doc_id",
        "left_semi",
    )
    ambiguous = duplicates.unionByName(locations.filter("doc_id IS NULL"))
    ambiguous.drop("file").write.parquet(f"{store_dir}/ambiguous")
    return key_locations


def _shard_count(spark: SparkSession, total_bytes: int, shard_bytes: int) -> int:
    """Round the shard count up to full task waves to avoid idle cores, unless shards get too small."""
    min_shards = math.ceil(total_bytes / shard_bytes)
    cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min_shards,
        min(math.ceil(min_shards / cores) * cores, total_bytes // CHUNK_BYTES),
    )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    shard_bytes: int = 64 << 20,
    index_keys: int = 100_000,
) -> TokenStore:
    """Tokenize every ``(doc_id, text)`` row into a new store; other columns are ignored.

    Each document ends with ``end_id``; a null or empty text produces only that token. Special
    token strings are encoded as ordinary text. Rows that share an id are all stored, ordered by
    text, and rows with a null id come last. Empty input produces an empty store.

    Args:
        path: a directory that does not exist yet, on a file system that PyArrow can open.
        tokenizer_file: a local JSON file in the ``tokenizers`` library's format.
        shard_bytes: approximate maximum bytes of input text per shard.
        index_keys: target number of keys per index partition.
    """
    spark = docs.sparkSession
    files.check_paths(spark, [], [path])
    store_dir = files.qualify_path(spark, path)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"

    texts = docs.select(col("doc_id").cast("long"), "text")
    shard_key = coalesce("doc_id", lit(2**63 - 1))
    histogram = KeyHistogram(texts, shard_key, stored_size())
    num_shards = _shard_count(spark, histogram.total_bytes, shard_bytes)
    boundaries = [
        splitter.key for splitter in histogram.splitters(num_shards, SHARD_TOLERANCE)
    ]
    histogram.discard()
    sorted_docs = (
        texts.withColumns(
            {"text": text_of("text"), "shard": range_index(shard_key, boundaries)}
        )
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions(asc_nulls_last("doc_id"), "text")
    )
    locations = materialize_with_stats(
        _write_shards(sorted_docs, store_dir, tokenizer_json, id_type, end_id)
    )

    key_locations = _write_keys(locations.rows, store_dir)
    num_partitions = max(1, math.ceil(key_locations.count / index_keys))
    manifest = {
        "id_type": id_type,
        "shards": [None] * num_shards,
        "index": [None] * num_partitions,
    }
    for partition in (
        _write_index(key_locations.rows, store_dir, num_partitions)
        .toArrow()
        .to_pylist()
    ):
        manifest["index"][partition.pop("part")] = partition
    start = 0
    shard_sizes = locations.rows.groupBy("shard", "file").agg(
        F.sum("length").alias("ids")
    )
    for shard in shard_sizes.toArrow().sort_by("shard").to_pylist():
        shard_id = shard.pop("shard")
        manifest["shards"][shard_id] = shard | {"start": start}
        start += shard["ids"]
    locations.discard()
    files.write_metadata_file(spark, f"{store_dir}/manifest.json", json.dumps(manifest))
    return TokenStore(spark, store_dir)


class TokenStore:
    """Reader for a store written by :func:`write_token_store`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = files.qualify_path(spark, path)
        manifest = json.loads(
            files.read_metadata_file(spark, f"{self._folder}/manifest.json")
        )
        self._id_type = np.dtype(manifest["id_type"])
        self._shards = manifest["shards"]
        self._index = manifest["index"]

    def keys(self) -> DataFrame:
        """Return every stored ``doc_id`` with its row count in ``rows``."""
        return self._spark.read.schema("doc_id long, rows long").parquet(
            f"{self._folder}/keys"
        )

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if absent. Uses three small reads and no Spark job."""
        digest = xxhash.xxh64_digest(doc_id.to_bytes(8, "little", signed=True), seed=42)
        partition = self._index[
            int.from_bytes(digest, "big", signed=True) % len(self._index)
        ]
        if partition is None:
            return None
        num_keys = partition["keys"]
        fingerprints = perfect_hash.compute_fingerprints(np.array([doc_id], np.int64))
        with _open(f"{self._folder}/{partition['file']}", "r") as file:
            pilots = _read_array(
                file,
                perfect_hash.PILOT_DTYPE,
                perfect_hash.bucket_indices(fingerprints, num_keys)[0],
                1,
            )
            records_offset = (
                perfect_hash.bucket_count(num_keys) * perfect_hash.PILOT_DTYPE.itemsize
            )
            [record] = _read_array(
                file,
                INDEX_RECORD_DTYPE,
                perfect_hash.slot_indices(fingerprints, pilots, num_keys)[0],
                1,
                records_offset,
            )
        if record["fingerprint"] != fingerprints[0]:
            return None
        with _open(
            f"{self._folder}/{self._shards[record['shard']]['file']}", "r"
        ) as file:
            return _read_array(file, self._id_type, record["offset"], record["length"])

    def locate(self, keys: DataFrame) -> DataFrame:
        """Return ``(doc_id, shard, offset, length)`` for each distinct key found in the store.

        Offsets and lengths are measured in tokens.
        """
        store_dir, index = self._folder, self._index

        def look_up(requested_keys: pa.Table) -> pa.Table:
            doc_ids = requested_keys["doc_id"].to_numpy()
            fingerprints, candidates = perfect_hash.compute_fingerprints(
                doc_ids
            ), np.zeros(len(requested_keys), INDEX_RECORD_DTYPE)
            if partition := index[requested_keys["part"][0].as_py()]:
                num_keys = partition["keys"]
                with _open(f"{store_dir}/{partition['file']}", "r") as file:
                    pilots = _read_array(
                        file,
                        perfect_hash.PILOT_DTYPE,
                        0,
                        perfect_hash.bucket_count(num_keys),
                    )
                    records = _read_array(
                        file, INDEX_RECORD_DTYPE, 0, num_keys, skip=pilots.nbytes
                    )
                key_pilots = pilots[perfect_hash.bucket_indices(fingerprints, num_keys)]
                candidates = records[
                    perfect_hash.slot_indices(fingerprints, key_pilots, num_keys)
                ]
            locations = {"doc_id": doc_ids} | {
                field: candidates[field].astype(np.int64) for field in LOCATION_COLUMNS
            }
            return pa.table(locations).filter(
                (candidates["fingerprint"] == fingerprints) & (candidates["length"] > 0)
            )

        distinct_keys = keys.select(col("doc_id").cast("long")).dropna().distinct()
        by_partition = distinct_keys.select(
            "doc_id", _index_partition(len(index))
        ).groupBy("part")
        return by_partition.applyInArrow(look_up, LOCATION_SCHEMA)

    def fetch(self, keys: DataFrame, packed: bool = False) -> DataFrame:
        """Return ``(doc_id, start, token_ids)`` for each distinct key found in the store.

        ``start`` is the document's global token offset. ``token_ids`` is an array, or the bytes of
        little-endian 32-bit integers if ``packed``. Rows that share a key are concatenated.
        """
        return self._read_places(self.locate(keys), packed)

    def scan(self, packed: bool = False) -> DataFrame:
        """Like :meth:`fetch`, but return every stored row, including null and duplicate ids."""
        ambiguous = self._spark.read.schema(LOCATION_SCHEMA).parquet(
            f"{self._folder}/ambiguous"
        )
        unique_key_locations = self.locate(self.keys().filter("rows = 1"))
        return self._read_places(unique_key_locations.union(ambiguous), packed)

    def _read_places(self, locations: DataFrame, packed: bool) -> DataFrame:
        store_dir = self._folder
        shards = self._shards
        id_type = self._id_type
        to_arrow = batches.binaries if packed else batches.lists

        def read_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in record_batches:
                shard = shards[batch["shard"][0].as_py()]
                offsets = batch["offset"].to_numpy()
                lengths = batch["length"].to_numpy()
                with _open(f"{store_dir}/{shard['file']}", "r") as file:
                    for chunk in batches.iter_chunks(
                        batches.lengths_to_bounds(lengths), batches.CHUNK_BYTES
                    ):
                        ids = _read_ranges(
                            file, id_type, offsets[chunk], lengths[chunk]
                        )
                        token_ids = to_arrow(
                            ids.astype("<i4"), batches.lengths_to_bounds(lengths[chunk])
                        )
                        doc_id, start = (
                            batch["doc_id"][chunk],
                            shard["start"] + offsets[chunk],
                        )
                        yield pa.record_batch(
                            dict(doc_id=doc_id, start=start, token_ids=token_ids)
                        )

        by_shard = locations.repartitionById(len(shards), col("shard").cast("int"))
        schema = (
            f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}"
        )
        return by_shard.sortWithinPartitions("offset").mapInArrow(
            read_partition, schema
        )


def _read_ranges(
    file: pa.NativeFile, dtype: np.dtype, offsets: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read and concatenate ranges sorted by offset, coalescing adjacent ranges into one read."""
    gaps = np.flatnonzero(offsets[1:] != (offsets + lengths)[:-1]) + 1
    run_starts = np.concatenate([[0], gaps])
    merged_ranges = zip(offsets[run_starts], np.add.reduceat(lengths, run_starts))
    return np.concatenate(
        [_read_array(file, dtype, offset, length) for offset, length in merged_ranges]
    )
