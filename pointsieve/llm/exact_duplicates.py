"""Exact duplicates, up to white space, found by exchanging fingerprints.

Every block of rows sorts the fingerprints of its texts, deals them out to
owners by their leading bits and sends each owner one Golomb-coded list.
Owners see which fingerprints occur more than once and answer each list with a
bitmap.  Only the suspects marked there move with their text: they are grouped
by SHA-256, and the smallest and largest text of each group prove that its
bytes are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointsieve.llm.storage import numbered, written
from pointsieve.llm.text_blocks import SPACES

PRINT_BITS = 48
# Fingerprints that one owner should hold at most, on average.
OWNER_PRINTS = 1 << 20


def golomb_encode(values: np.ndarray, universe: int) -> bytes:
    """Sorted integers below ``universe`` as Golomb codes of their gaps: all
    quotients in unary, then all remainders, with the divisor a power of two."""
    digits = max(0, (universe // len(values)).bit_length() - 1)
    gaps = np.diff(values.astype(np.int64), prepend=0)
    ends = np.cumsum((gaps >> digits) + 1)
    unary = np.zeros(int(ends[-1]), np.uint8)
    unary[ends - 1] = 1
    rest = (gaps[:, None] >> np.arange(digits - 1, -1, -1)) & 1
    return np.packbits(np.concatenate([unary, rest.ravel().astype(np.uint8)])).tobytes()


def golomb_decode(code: bytes, count: int, universe: int) -> np.ndarray:
    digits = max(0, (universe // count).bit_length() - 1)
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    ends = np.flatnonzero(bits)[:count]
    quotients = np.diff(ends, prepend=-1) - 1
    rest = bits[ends[-1] + 1 : ends[-1] + 1 + count * digits].reshape(count, digits).astype(np.int64)
    return np.cumsum((quotients << digits) + rest @ (1 << np.arange(digits - 1, -1, -1, dtype=np.int64)))


def _marked(rows: DataFrame, text: str, owners: int) -> DataFrame:
    """Adds digests and, per block and owner, the message in one of its rows."""
    columns = rows.columns
    span = (1 << PRINT_BITS) // owners

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            texts = batch.column(columns.index(text))
            digests, lengths = [], []
            for value in texts:
                value = value.as_py() or ""
                lengths.append(len(value))
                digests.append(hashlib.sha256(value.encode().translate(None, SPACES)).digest())
            count = len(digests)
            leading = np.frombuffer(b"".join(digests), ">u8").reshape(count, 4)[:, 0] if count else np.zeros(0, np.uint64)
            prints = (leading >> np.uint64(64 - PRINT_BITS)).astype(np.int64)
            order = np.argsort(prints, kind="stable")
            owner = prints // span
            borders = np.searchsorted(owner[order], np.arange(owners + 1))
            slots = np.empty(count, np.int64)
            messages: list[bytes | None] = [None] * count
            for o in np.flatnonzero(np.diff(borders)):
                own = order[borders[o] : borders[o + 1]]
                slots[own] = np.arange(len(own))
                messages[own[0]] = golomb_encode(prints[own] - o * span, span)
            sizes = np.diff(borders)[owner] if count else slots
            block = (task << 24) + number
            added = [
                pa.array((np.int64(block) << 20) + np.arange(count)), pa.array(np.full(count, block)), pa.array(owner),
                pa.array(slots), pa.array(sizes), pa.array(messages, pa.binary()), pa.array([d.hex() for d in digests], pa.string()),
                pa.array(lengths, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*columns, *NEW])

    extra = ["bigint"] * 5 + ["binary", "string", "bigint"]
    schema = rows.select("*", *[F.lit(None).cast(t).alias(n) for n, t in zip(NEW, extra)]).schema
    return rows.mapInArrow(mark, schema)


NEW = ["__row", "__block", "__owner", "__slot", "__sent", "__message", "__sha256", "__length"]


def _answers(marked: DataFrame, owners: int) -> DataFrame:
    """Bitmaps (64 rows a number) of the fingerprints that occur elsewhere too."""
    span = (1 << PRINT_BITS) // owners
    messages = marked.where("__message is not null").select("__owner", "__block", "__sent", "__message")

    def answer(group: pa.Table) -> pa.Table:
        sent = group.column("__sent").to_pylist()
        lists = [golomb_decode(m, n, span) for m, n in zip(group.column("__message").to_pylist(), sent)]
        _, which, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        repeated = np.split(counts[which] > 1, np.cumsum(sent)[:-1])
        maps = []
        for bits in repeated:
            padded = np.zeros(-(-len(bits) // 64) * 64, np.uint8)
            padded[: len(bits)] = bits
            maps.append(np.packbits(padded, bitorder="little").view("<i8"))
        kept = [i for i, bits in enumerate(repeated) if bits.any()]
        columns = [group.column(c).combine_chunks().take(pa.array(kept, pa.int64())) for c in ("__block", "__owner")]
        return pa.table([*columns, pa.array([maps[i] for i in kept], pa.list_(pa.int64()))], ["__block", "__owner", "__bits"])

    return messages.groupBy("__owner").applyInArrow(answer, "__block long, __owner long, __bits array<bigint>")


def find_exact_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every row.

    Texts are equal when they match without white space; null counts as empty.
    Of equal texts the longest original stays, then the smallest ``doc_id``
    (null last), then the first row read, so of repeated rows one stays.
    ``keep_id`` is the ``doc_id`` of the row that stays.  All columns are kept.
    """
    docs, names = numbered(docs.drop("keep_id", "group_size", "kept", "text_sha256"))
    text, doc_id = names[text], names["doc_id"]
    owners = 1 << max(6, (docs.count() // OWNER_PRINTS).bit_length())
    marked = written(_marked(docs, text, owners), "marked")
    answers = written(_answers(marked, owners), "repeated")
    repeated = F.expr("coalesce(getbit(__bits[cast(__slot div 64 as int)], cast(__slot % 64 as int)) = 1, false)")
    answered = marked.join(answers, ["__block", "__owner"], "left")
    suspects = answered.where(repeated)
    plain = F.translate(F.coalesce(F.col(text), F.lit("")), SPACES.decode(), "")
    best = F.min(F.struct((-F.col("__length")).alias("length"), F.col(doc_id).isNull().alias("none"), F.col(doc_id).alias("doc_id"), "__row"))
    groups = suspects.groupBy("__sha256").agg(
        best.alias("best"), F.count("*").alias("size"), F.min(plain).alias("least"), F.max(plain).alias("greatest")
    )
    equal = F.when(F.col("least") == F.col("greatest"), F.col("size")).otherwise(
        F.raise_error(F.lit("different texts have the same SHA-256")).cast("bigint")
    )
    groups = written(groups.select("__sha256", "best", equal.alias("size")).where("size > 1"), "groups")
    single = F.col("size").isNull()
    found = {
        "keep_id": F.when(single, F.col(doc_id)).otherwise(F.col("best.doc_id")),
        "group_size": F.coalesce("size", F.lit(1)),
        "kept": single | (F.col("best.__row") == F.col("__row")),
    }
    alone = {"keep_id": F.col(doc_id), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)}

    def described(rows: DataFrame, added: dict[str, Column]) -> DataFrame:
        own = [F.col(c).alias(name) for name, c in names.items()]
        return rows.select(*own, *[c.alias(name) for name, c in added.items()], F.col("__sha256").alias("text_sha256"))

    # Texts whose fingerprint occurs once stay where they are.
    return described(answered.where(~repeated), alone).unionByName(described(suspects.join(groups, "__sha256", "left"), found))
