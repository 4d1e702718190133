"""Token files: a corpus as shards of succinct bit planes.

A shard holds the ids of consecutive documents as a wavelet matrix: one bit
plane for each binary digit of the ids, most significant first, each followed
by a stable sort of the ids by that digit.  With counts of set bits the planes
answer, without unpacking, which id stands at a position, how often an id
occurs before a position and where it occurs.

Shards are rows of a Parquet table, which any store that Spark reaches can
hold; Parquet's compression makes each a compressed file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointsieve.llm.byte_pairs import codec
from pointsieve.llm.text_blocks import binary_column, blocks
from pointsieve.session import bounded_broadcast, scratch_path

SHARD_IDS = 1 << 19
SHARD_SCHEMA = "part int, part_start long, n_ids long, digits int, documents binary, lengths binary, planes binary"
BLOCK = 64


class WaveletMatrix:
    """Access, counting and lookup over ids kept as bit planes."""

    def __init__(self, planes: np.ndarray, length: int):
        """``planes``: for each digit a row of packed bits."""
        self.packed, self.length, self.digits = planes, length, len(planes)
        ones = np.bitwise_count(planes.reshape(self.digits, -1, BLOCK // 8)).sum(2, dtype=np.int64)
        self.before = np.concatenate([np.zeros((self.digits, 1), np.int64), np.cumsum(ones, 1)], 1)
        self.zeros = length - self.before[:, -1]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        digits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        width = -(-len(ids) // BLOCK) * BLOCK // 8
        planes = np.zeros((digits, width), np.uint8)
        for row in range(digits):
            digit = (ids >> np.uint32(digits - 1 - row) & np.uint32(1)).astype(bool)
            packed = np.packbits(digit)
            planes[row, : len(packed)] = packed
            ids = np.concatenate([ids[~digit], ids[digit]])
        return cls(planes, len(ids))

    def _rank(self, row: int, i: int) -> int:
        """Set bits among the first ``i`` of a plane."""
        block, rest = divmod(i, BLOCK)
        part = self.packed[row, block * BLOCK // 8 : block * BLOCK // 8 + -(-rest // 8)]
        return int(self.before[row, block]) + int(np.unpackbits(part, count=rest).sum()) if rest else int(self.before[row, block])

    def _select(self, row: int, bit: int, k: int) -> int:
        """Position of occurrence ``k`` (from 0) of a bit in a plane."""
        low, high = 0, self.length
        while low < high:
            middle = (low + high) // 2
            seen = self._rank(row, middle + 1)
            low, high = (low, middle) if (seen if bit else middle + 1 - seen) > k else (middle + 1, high)
        return low

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        value = 0
        for row in range(self.digits):
            bit = self.packed[row, i // 8] >> (7 - i % 8) & 1
            seen = self._rank(row, i)
            i = int(self.zeros[row]) + seen if bit else i - seen
            value = value << 1 | int(bit)
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id before ``end`` lie after the last sort."""
        if value >> self.digits:
            return 0, 0
        first = 0
        for row in range(self.digits):
            a, b = self._rank(row, first), self._rank(row, end)
            if value >> (self.digits - 1 - row) & 1:
                first, end = int(self.zeros[row]) + a, int(self.zeros[row]) + b
            else:
                first, end = first - a, end - b
        return first, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often an id occurs before position ``end``."""
        first, last = self._range(value, self.length if end is None else end)
        return last - first

    def locate(self, value: int, k: int) -> int:
        """Position of occurrence ``k`` (from 0) of an id; it must exist."""
        i = self._range(value, self.length)[0] + k
        for row in range(self.digits - 1, -1, -1):
            bit = value >> (self.digits - 1 - row) & 1
            i = self._select(row, bit, i - int(self.zeros[row]) if bit else i)
        return i

    def to_ids(self) -> np.ndarray:
        """All ids in order, rebuilt from the last sort to the first."""
        ids = np.zeros(self.length, np.uint32)
        for row in range(self.digits - 1, -1, -1):
            digit = np.unpackbits(self.packed[row], count=self.length).view(bool)
            zeros = int(self.zeros[row])
            merged = np.empty_like(ids)
            merged[~digit] = ids[:zeros]
            merged[digit] = ids[zeros:] | np.uint32(1 << (self.digits - 1 - row))
            ids = merged
        return ids


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int = 2, path: str | None = None) -> str:
    """Writes the ids of all documents, each followed by ``end_id``, and returns
    the folder (a fresh one in the shared scratch space by default).

    Shards follow ascending ``doc_id`` (null first; equal ones by text).  A
    null or empty text has only the end id.  A document lies in one shard.
    """
    path = path or scratch_path(docs.sparkSession, "token-files")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0  # number: ids of this task so far
        names: list[pa.Array] = []
        ids: list[np.ndarray] = []
        lengths: list[np.ndarray] = []

        def shard() -> pa.RecordBatch:
            flat = np.concatenate(ids)
            matrix = WaveletMatrix.of(flat)
            documents = pa.concat_arrays(names)
            # Document ids travel as an Arrow column of their own, nulls included.
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, pa.schema([("doc_id", pa.int64())])) as stream:
                stream.write_batch(pa.RecordBatch.from_arrays([documents], ["doc_id"]))
            values = [part, number, len(flat), matrix.digits, sink.getvalue().to_pybytes(), np.concatenate(lengths).tobytes(), matrix.packed.tobytes()]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            columns = [pa.array([v], k) for v, k in zip(values, kinds)]
            names.clear(), ids.clear(), lengths.clear()
            return pa.RecordBatch.from_arrays(columns, ["part", "part_start", "n_ids", "digits", "documents", "lengths", "planes"])

        for batch in batches:
            for first, end, data, offsets in blocks(batch.column(1)):
                found, bounds = codec(vocabulary).encode(data, offsets)
                ids.append(np.insert(found, bounds[1:], np.uint32(end_id)))
                lengths.append(np.diff(bounds) + 1)
                names.append(batch.column(0).slice(first, end - first))
                if sum(map(len, ids)) >= SHARD_IDS // 2:
                    done = sum(map(len, ids))
                    yield shard()
                    number += done
        if ids:
            yield shard()

    ordered.mapInArrow(shards, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)
    return path


def read_token_files(shards: DataFrame) -> DataFrame:
    """Documents of a table of shards: ``doc_id``, ``start`` (ids of all
    documents before), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    running = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each writing task.
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("total"))
    parts = parts.select("part", F.coalesce(F.sum("total").over(running), F.lit(0)).alias("before"))
    placed = shards.join(bounded_broadcast(parts), "part").select(
        (F.col("before") + F.col("part_start")).alias("first"), "n_ids", "digits", "documents", "lengths", "planes"
    )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                first, length, digits, documents, lengths, planes = (batch.column(c)[i] for c in range(6))
                packed = np.frombuffer(planes.as_py(), np.uint8).reshape(digits.as_py(), -1)
                ids = WaveletMatrix(packed, length.as_py()).to_ids()
                counts = np.frombuffer(lengths.as_py(), np.int64)
                offsets = np.concatenate([[0], np.cumsum(counts)])
                names = pa.ipc.open_stream(documents.as_py()).read_all().column(0).combine_chunks()
                columns = [names, pa.array(offsets[:-1] + first.as_py()), pa.array(counts), binary_column(ids, offsets)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
