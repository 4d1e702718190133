"""Packing of tokenised documents into fixed-length training sequences.

Each document gets a small vector: hashed counts of its token ids, projected to
three dimensions.  The position of that vector on a Hilbert curve orders the
documents, so that neighbours on the curve have similar wording.  Spark
range-sorts by this position, and every partition fills sequences along its
stretch of the curve, cutting documents where a sequence is full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointsieve.llm.byte_pairs import codec
from pointsieve.llm.storage import written
from pointsieve.llm.text_blocks import binary_column, blocks

BUCKETS = 256
DIMENSIONS = 3
BITS = 10
# Sequence ids of one partition start at a multiple of this.
PARTITION_STRIDE = 1 << 36


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions of integer points (one row each) on a Hilbert curve through a
    cube of ``2 ** bits`` cells a side."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for axis in range(n):
            set_ = (x[axis] & high) != 0
            swap = np.where(set_, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(set_, low, swap)
            x[axis] ^= swap
    for axis in range(1, n):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(n):
            key = (key << 1) | ((x[axis] >> level) & 1)
    return key


def curve_positions(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hilbert position of each document, from its token ids."""
    count = len(offsets) - 1
    lengths = np.diff(offsets)
    owner = np.repeat(np.arange(count), lengths)
    bags = np.bincount(owner * BUCKETS + ids % BUCKETS, minlength=count * BUCKETS).reshape(count, BUCKETS)
    directions = np.random.default_rng(7).choice([-1.0, 1.0], (BUCKETS, DIMENSIONS))
    shares = bags / np.maximum(lengths, 1)[:, None]
    # Projections of shares lie within -1 and 1, most of them near the middle.
    spread = (np.tanh(4 * (shares @ directions)) + 1) / 2
    return hilbert_keys(np.minimum(spread * (1 << BITS), (1 << BITS) - 1).astype(np.int64))


def _powers_of_two(n: int) -> list[int]:
    return [1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]


class SequenceFiller:
    """Fills sequences of ``size`` ids from documents in the order they come."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.sequence = size, first_sequence
        self.open: list[tuple] = []
        self.filled = 0

    def _close(self, sizes: list[int]) -> Iterator[tuple]:
        """Deals the open pieces out to sequences of the given sizes."""
        pieces, self.open, self.filled = self.open[::-1], [], 0
        for size in sizes:
            at = 0
            while at < size:
                doc, start, ids, total = pieces.pop()
                take = min(size - at, len(ids))
                yield doc, start, take, ids[:take], total, self.sequence, at
                at += take
                if take < len(ids):
                    pieces.append((doc, start + take, ids[take:], total))
            self.sequence += 1

    def add(self, doc: int | None, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        while start < len(ids):
            piece = ids[start : start + self.size - self.filled]
            self.open.append((doc, start, piece, len(ids)))
            start += len(piece)
            self.filled += len(piece)
            if self.filled == self.size:
                yield from self._close([self.size])

    def finish(self) -> Iterator[tuple]:
        """The rest goes to sequences whose lengths are powers of two, which
        need no padding."""
        yield from self._close(_powers_of_two(self.filled))


PIECES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ]
)


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Packs every document (``doc_id``, ``text``) into sequences of ``size`` ids.

    ``end_id`` follows each document, so a null or empty text still has one id.
    Each row of the result is a piece: ``length`` ids of its document from
    ``start`` on (``ids``: little-endian unsigned 32-bit), at ``offset`` of
    sequence ``sequence_id``.  Only the last sequences of a partition are
    shorter than ``size``; their lengths are powers of two.  Rows with a null
    or repeated ``doc_id`` are packed like any others; other columns are left out.
    """
    narrow = codec(vocabulary).narrow
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in blocks(batch.column(1)):
                ids, bounds = codec(vocabulary).encode(data, offsets)
                keys = curve_positions(ids, bounds)
                columns = [pa.array(keys), batch.column(0).slice(first, end - first), binary_column(ids.astype(narrow), bounds)]
                yield pa.RecordBatch.from_arrays(columns, ["position", "doc_id", "ids"])

    placed = written(texts.mapInArrow(place, "position long, doc_id long, ids binary"), "placed")
    along = placed.repartitionByRange("position", "doc_id", F.crc32("ids")).sortWithinPartitions("position", "doc_id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filler = SequenceFiller(size, TaskContext.get().partitionId() * PARTITION_STRIDE)
        arrow = pa.schema([(f.name, pa.binary() if f.name == "ids" else pa.int64()) for f in PIECES])

        def table(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces)) or [[]] * len(arrow)
            columns[3] = [ids.tobytes() for ids in columns[3]]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

        for batch in batches:
            documents = batch.column(0).to_pylist()
            for first, _, data, offsets in blocks(batch.column(1)):
                ids = np.frombuffer(data.tobytes(), narrow)
                bounds = (offsets // ids.itemsize).tolist()
                pieces = []
                for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    own = np.append(ids[a:b].astype("<u4"), np.uint32(end_id))
                    pieces.extend(filler.add(documents[first + i], own))
                yield table(pieces)
        yield table(list(filler.finish()))

    return along.select("doc_id", "ids").mapInArrow(pack, PIECES)
