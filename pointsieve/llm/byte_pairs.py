"""Byte-level BPE encoding and decoding of whole text columns.

Two neighbouring bytes that occur inside no vocabulary token can never end up
in one token, so the text may be cut between them for certain.  The pieces are
encoded independently and concatenated.  Most pieces are words that occur again
and again; each distinct piece of a block of texts is encoded once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.llm.text_blocks import binary_column, blocks, ragged_take, slice_prints

# The pre-tokenisation rule of byte-level BPE vocabularies.
CONTRACTIONS = ["'s", "'t", "'re", "'ve", "'m", "'ll", "'d"]
PATTERN = "|".join(CONTRACTIONS) + r"| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Pieces beyond this many bytes are encoded one by one instead of being looked
# up by their 64-bit fingerprint.
LONG_PIECE = 256
# White space that forms one pre-token.  The regex engine keeps a state for each of
# its characters and gives up at about a million, so such runs are split off first.
LONG_RUN = 1 << 16
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_SPACE = re.compile(f"(?<!{SPACE}){SPACE}{{{LONG_RUN},}}")
# Distinct pieces whose ids a worker remembers, some tens of bytes each.
KNOWN_PIECES = 1_000_000


def _byte_of_character() -> dict[str, int]:
    """The printable stand-in characters in which vocabulary files spell bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def encode_whole(coder: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of one text, in which special tokens of the coder count as such.  Of a run
    of white space the pattern leaves the last character to what follows, unless that
    is a special token or nothing."""
    parts, done = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end()
        if end < len(text) and not any(text.startswith(s, end) for s in coder.special_tokens_set):
            end -= 1
        parts.append(coder.encode_to_numpy(text[done : run.start()], allowed_special="all"))
        parts.append(coder._encode_single_piece(text[run.start() : end]))
        done = end
    parts.append(coder.encode_to_numpy(text[done:], allowed_special="all"))
    return np.concatenate([np.asarray(p, np.uint32) for p in parts])


class BytePairCodec:
    """Encodes and decodes with one vocabulary file (tokenizers JSON format)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte_of = _byte_of_character()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.coder = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = [t.encode() for t in special]
        self.separator, self.separator_id = next(iter(special.items()))
        tokens = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        table = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.token_bytes = np.frombuffer(b"".join(table), np.uint8)
        self.token_lengths = np.array([len(t) for t in table], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.narrow = "<u2" if len(table) <= 1 << 16 else "<u4"  # the smallest type that holds all ids
        self._forget()
        self.forced = self._forced_boundaries([*ranks, *self.special, *(c.encode() for c in CONTRACTIONS)])

    @staticmethod
    def _forced_boundaries(tokens: list[bytes]) -> np.ndarray:
        """For each pair of bytes, whether a text may be cut between them.

        Beside pairs inside tokens, pairs stay whole whose cut could change
        how the pattern splits the text: after white space, before an
        apostrophe, and next to bytes of longer UTF-8 characters.
        """
        free = np.ones((256, 256), bool)
        for token in tokens:
            for pair in zip(token, token[1:]):
                free[pair] = False
        free[128:] = free[:, 128:] = False
        free[[*b" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f"]] = False
        free[:, ord("'")] = False
        return free.ravel()

    def _encode_text(self, text: str) -> np.ndarray:
        return encode_whole(self.coder, text)

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each piece, end to end, and the number of ids of each.  Short
        pieces travel in one string, kept apart by a special token."""
        joined = self.separator.encode().join(pieces).decode()
        special = joined.count(self.separator) >= len(pieces) or any(s.decode() in joined for s in self.special[1:])
        if special or any(len(p) >= LONG_RUN for p in pieces):
            own = [self._encode_text(p.decode()) for p in pieces]
            return np.concatenate(own), np.array([len(ids) for ids in own])
        ids = self.coder.encode_to_numpy(joined, allowed_special="all").astype(np.uint32)
        breaks = np.flatnonzero(ids == self.separator_id)
        lengths = np.diff(np.concatenate([[-1], breaks, [len(ids)]])) - 1
        return np.delete(ids, breaks), lengths

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.known_starts = self.known_lengths = np.zeros(0, np.int64)
        self.known_ids = np.zeros(0, np.uint32)

    def _learn(self, prints: np.ndarray, pieces: list[bytes]) -> None:
        """Adds pieces to those whose ids are known; ``prints`` ascend."""
        ids, lengths = self._encode_pieces(pieces)
        starts = len(self.known_ids) + np.cumsum(lengths) - lengths
        at = np.searchsorted(self.known, prints)
        self.known = np.insert(self.known, at, prints)
        self.known_starts = np.insert(self.known_starts, at, starts)
        self.known_lengths = np.insert(self.known_lengths, at, lengths)
        self.known_ids = np.concatenate([self.known_ids, ids])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the UTF-8 texts ``data[offsets[i] : offsets[i + 1]]``, end to
        end, and the offsets of each text's ids."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        begins = np.zeros(len(data), bool)
        begins[1:] = self.forced[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        prints = slice_prints(data, starts, ends)
        long = np.flatnonzero(ends - starts > LONG_PIECE)
        prints[long] = ~np.arange(len(long), dtype=np.uint64)
        distinct, first, which = np.unique(prints, return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[at] != distinct)
        if len(new):
            text = data.tobytes()
            self._learn(distinct[new], [text[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            at = np.searchsorted(self.known, distinct)
        at = at[which]
        lengths = self.known_lengths[at]
        ids = ragged_take(self.known_ids, self.known_starts[at], lengths)
        if len(long):  # the stand-in fingerprints of long pieces hold for this block only; they sort last
            kept = np.searchsorted(self.known, ~np.uint64(len(long)))
            self.known, self.known_starts, self.known_lengths = (
                a[:kept] for a in (self.known, self.known_starts, self.known_lengths)
            )
            # Their ids came last too.
            self.known_ids = self.known_ids[: int((self.known_starts + self.known_lengths).max(initial=0))]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return ids, before[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of the ids; bytes that form no character become U+FFFD."""
        raw = ragged_take(self.token_bytes, self.token_starts[ids], self.token_lengths[ids]).tobytes()
        return raw.decode("utf-8", "replace").encode()


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file, loaded once in each worker process."""
    return BytePairCodec(path)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replaces the text column by ``ids``: the token ids of the whole text as
    little-endian unsigned 32-bit integers in a binary value.

    All other columns stay.  A null or empty text has no ids (an empty value);
    text that spells a special token becomes that token's id.
    """
    others = [c for c in docs.columns if c not in (text, ids)]
    rows = docs.select(*[F.col(f"`{c}`") for c in others], F.coalesce(F.col(text), F.lit("")).alias(text))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(len(others))
            for first, end, data, offsets in blocks(column):
                found, bounds = codec(vocabulary).encode(data, offsets)
                kept = [batch.column(i).slice(first, end - first) for i in range(len(others))]
                yield pa.RecordBatch.from_arrays([*kept, binary_column(found, bounds)], [*others, ids])

    schema = docs.select(*[F.col(f"`{c}`") for c in others], F.lit(b"").cast("binary").alias(ids)).schema
    return rows.mapInArrow(encode, schema)


def decode_ids(rows: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Adds ``text``: the text that the ids (as ``encode_texts`` writes them)
    stand for, special tokens included.  Null ids give an empty text."""
    columns = [c for c in rows.columns if c != text]
    ready = rows.select(*[F.coalesce(F.col(c), F.lit(b"")).alias(c) if c == ids else F.col(f"`{c}`") for c in columns])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in blocks(batch.column(columns.index(ids))):
                values = np.frombuffer(data.tobytes(), "<u4")
                found = [codec(vocabulary).decode(values[a:b]) for a, b in zip(offsets // 4, offsets[1:] // 4)]
                kept = [batch.column(i).slice(first, end - first) for i in range(len(columns))]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(found, pa.binary()).cast(pa.string())], [*columns, text])

    return ready.mapInArrow(decode, ready.withColumn(text, F.lit("")).schema)
