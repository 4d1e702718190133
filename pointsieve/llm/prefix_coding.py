"""Byte-level BPE by prefixes: exact encoding, appending and editing.

Every prefix of a piece of text has one encoding, hence one last token.  A token
that ends at a byte is that last token exactly if it may stand behind the last
token of what precedes it, which the two alone decide.  So a table of last tokens
grows byte by byte, text appended never changes what it holds, and behind an edit
it is right again as soon as it agrees with the old table over the length of the
longest token.

A text is first split by the pre-tokenisation pattern.  Each match is encoded for
itself, and matches that occur again and again are looked up.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.llm.byte_pairs import PATTERN
from pointsieve.llm.text_blocks import row_slices

# Pieces and pairs of tokens that a worker remembers, some 200 bytes each.
KNOWN = 300_000
# Longer pieces hardly ever occur twice.
KNOWN_LENGTH = 64
# The same pattern where all characters are ASCII, for the faster engine.
ASCII_PATTERN = PATTERN.replace(r"\p{L}", "a-zA-Z").replace(r"\p{N}", "0-9").replace(" ?a-zA-Z+", " ?[a-zA-Z]+").replace(" ?0-9+", " ?[0-9]+")
BORDER = regex.compile(r"(?<=\S)\s")


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (tiktoken format) with their ids."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def token_table(ranks: dict[bytes, int]) -> pa.Array:
    """The bytes of each id."""
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.binary())


class PrefixTable:
    """A piece of text with the last token of each of its prefixes."""

    def __init__(self, coder: PrefixCoder, data: bytes = b""):
        self.coder, self.data, self.last = coder, b"", [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Adds bytes at the end."""
        self.data += data
        self._grow(len(self.data))

    def replace(self, start: int, end: int, data: bytes) -> None:
        """Puts ``data`` in place of the bytes from ``start`` to ``end``."""
        old, moved = self.last, len(data) - (end - start)
        self.data = self.data[:start] + data + self.data[end:]
        self.last = old[: start + 1]
        same = 0
        while len(self.last) <= len(self.data) and same < self.coder.longest:
            self._grow(len(self.last))
            at = len(self.last) - 1
            same = same + 1 if at >= start + len(data) and self.last[at] == old[at - moved] else 0
        self.last += old[len(self.last) - moved :]

    def _grow(self, end: int) -> None:
        last, lengths = self.last, self.coder.lengths
        stop = len(last) - 1
        seen = max(0, stop - self.coder.longest)
        # All tokens in the text by their ends; of one end the longest first.
        for at, token in self.coder.finder.iter(self.data[seen:end].decode("latin-1")):
            at += seen
            if at == stop:
                before = last[at + 1 - lengths[token]]
                if before < 0 or self.coder.may_follow(before, token):
                    last.append(token)
                    stop += 1

    def ids(self) -> array:
        """The tokens of the whole piece."""
        found, at = array("i"), len(self.data)
        while at:
            found.append(self.last[at])
            at -= self.coder.lengths[self.last[at]]
        found.reverse()
        return found


class PrefixCoder:
    """Encodes and decodes by a file of token ranks (tiktoken format), remembering up
    to ``limit`` pieces and as many pairs of tokens."""

    def __init__(self, path: str, limit: int = KNOWN):
        self.limit = limit
        self.ranks = read_ranks(path)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.lengths = {rank: len(token) for token, rank in self.ranks.items()}
        self.finder = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.finder.add_word(token.decode("latin-1"), rank)
        self.finder.make_automaton()
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}  # their ids as 32-bit integers
        self.pattern = regex.compile(PATTERN)
        self.split_ascii = re.compile(ASCII_PATTERN, re.ASCII).findall

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; none for a single byte."""
        if token not in self.halves:
            data = self.tokens[token]
            splits = ((self.ranks.get(data[:i], token), self.ranks.get(data[i:], token)) for i in range(1, len(data)))
            made = (s for s in splits if max(s) < token and self._stay_apart(*s, token))
            self.halves[token] = next(made, None)
        return self.halves[token]

    def _stay_apart(self, left: int, right: int, limit: int) -> bool:
        """Whether no merge below the rank ``limit`` joins bytes of both tokens.

        Merges are undone from the last to the first.  The tokens at the border
        would have been joined if that merge ranked before the one just undone;
        of equal ranks the leftmost is merged first.
        """
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], limit) < limit:
                return False
            parts = {t: self._halves(t) for t in (left, right)}
            if parts[right] and (right >= left or not parts[left]):
                limit, right = right + 1, parts[right][0]
            elif parts[left]:
                limit, left = left, parts[left][1]
            else:
                return True

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens gives these two again."""
        found = self.pairs.get((left, right))
        if found is None:
            if len(self.pairs) >= self.limit:
                self.pairs.clear()
            found = self.pairs[left, right] = self._stay_apart(left, right, len(self.tokens) + max(left, right))
        return found

    @cached_property
    def stand_ins(self) -> dict[int, str]:
        """Characters that this edition of Unicode and that of the tiktoken library
        class differently as letters or digits, each with one classed the same way."""
        plain = {bytes([i]): i for i in range(256)}
        found: dict[int, str] = {}
        for kind, example in (("L", "é"), ("N", "²")):
            only = tiktoken.Encoding(kind, pat_str=rf"\p{{{kind}}}", mergeable_ranks=plain, special_tokens={})
            here = regex.compile(rf"\p{{{kind}}}")
            for first in range(0, 0x110000, 1 << 12):
                if 0xD800 <= first < 0xE000:  # halves of other characters
                    continue
                some = "".join(map(chr, range(first, first + (1 << 12))))
                own, library = set(here.findall(some)), set(bytes(only.encode_ordinary(some)).decode())
                found |= {ord(c): "€" for c in own - library if ord(c) not in found}
                found |= {ord(c): example for c in library - own}
        return found

    @cached_property
    def has_stand_ins(self):
        """Finds texts that may hold such a character."""
        near = "".join(regex.escape(chr(c)) for c in self.stand_ins if c < 0x10000)
        return re.compile(f"[{near}\U00010000-\U0010ffff]").search

    def split(self, text: str) -> list[str]:
        """The matches of the pre-tokenisation pattern, which cover the text."""
        if text.isascii():
            return self.split_ascii(text)
        if not self.has_stand_ins(text):
            return self.pattern.findall(text)
        classed = text.translate(self.stand_ins)
        return [text[m.start() : m.end()] for m in self.pattern.finditer(classed)]

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        ids = array("i", [self.ranks[data]]) if data in self.ranks else PrefixTable(self, data).ids()
        found = ids.tobytes()
        if len(piece) <= KNOWN_LENGTH:
            if len(self.known) >= self.limit:
                self.known.clear()
            self.known[piece] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, in which nothing counts as a special token."""
        pieces = self.split(text)
        found = [*map(self.known.get, pieces)]
        if None in found:
            found = [self.known.get(p) or self._encode_piece(p) for p in pieces]
        return np.frombuffer(b"".join(found), np.int32)

    def encode_edited(self, text: str, ids: np.ndarray, start: int, end: int, new: str) -> tuple[str, np.ndarray]:
        """The text with ``new`` in place of the characters from ``start`` to
        ``end``, and its ids, of which only those near the edit are encoded anew.

        The pattern always splits where white space begins, so the text is encoded
        from the last such place before the edit to the first one behind it.
        """
        first = next((i for i in range(start - 1, 0, -1) if BORDER.match(text, i)), 0)
        behind = BORDER.search(text, end + 1)
        last = behind.start() if behind else len(text)
        ends = np.cumsum([0, *map(self.lengths.__getitem__, ids.tolist())])
        a, b = np.searchsorted(ends, [len(text[:first].encode()), len(text[:last].encode())])
        middle = self.encode(text[first:start] + new + text[end:last])
        return text[:start] + new + text[end:], np.concatenate([ids[:a], middle, ids[b:]])

    @cached_property
    def table(self) -> pa.Array:
        """The bytes of each id."""
        return token_table(self.ranks)


@lru_cache(maxsize=2)
def coder(path: str, limit: int = KNOWN) -> PrefixCoder:
    """The coder of a rank file, loaded once in each worker process."""
    return PrefixCoder(path, limit)


def id_lists(found: list) -> pa.Array:
    """Sequences of ids as one column of lists."""
    flat = np.concatenate([np.zeros(0, np.int32), *(np.asarray(f, np.int32) for f in found)])
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)]).astype(np.int32), pa.array(flat))


def spelt(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The bytes that each list of ids stands for in a table of tokens."""
    flat, bounds = ids.flatten(), np.cumsum([0, *pc.list_value_length(ids).to_pylist()])
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), tokens.take(flat)), b"")


def encode_by_prefixes(docs: DataFrame, ranks: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replaces the text column by ``ids``, the token ids (array<int>) of each
    whole text under the rank file ``ranks``.

    All other columns stay.  Null and empty texts have no ids (an empty array).
    Strings that spell special tokens are ordinary text.
    """
    others = [c for c in docs.columns if c not in (text, ids)]
    rows = docs.select(*[F.col(f"`{c}`") for c in others], F.coalesce(F.col(f"`{text}`"), F.lit("")).alias(text))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, pc.utf8_length(batch.column(len(others)))):
                found = [coder(ranks).encode(t) for t in part.column(len(others)).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(others)], id_lists(found)], [*others, ids])

    schema = docs.select(*[F.col(f"`{c}`") for c in others], F.array(F.lit(0)).alias(ids)).schema
    return rows.mapInArrow(encode, schema)


def decode_by_prefixes(rows: DataFrame, ranks: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Adds ``decoded``: the bytes that each row's ids stand for.  Ids may have
    been cut anywhere, so the bytes need not form whole characters.  Null ids
    give no bytes (an empty value)."""
    columns = [c for c in rows.columns if c != decoded]
    none = F.array().cast("array<int>")
    ready = rows.select(*[F.coalesce(F.col(f"`{c}`"), none).alias(c) if c == ids else F.col(f"`{c}`") for c in columns])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, pc.list_value_length(batch.column(columns.index(ids)))):
                found = spelt(part.column(columns.index(ids)), coder(ranks).table)
                yield pa.RecordBatch.from_arrays([*part.columns, found], [*columns, decoded])

    return ready.mapInArrow(decode, ready.withColumn(decoded, F.lit(b"")).schema)


def encode_edits(rows: DataFrame, ranks: str) -> DataFrame:
    """Applies one edit to each encoded text without encoding all of it again.

    ``rows`` has ``text``, its ``ids``, and ``edit_start``, ``edit_end`` (characters,
    the end exclusive) and ``edit_text``, which takes their place; both at the
    text's end append.  Text and ids are returned as edited, all other columns
    as they are.  Where a position or the new text is null, the row stays as it
    is.  Positions beyond the text mean its end; a null text counts as empty.
    """
    edit = ["edit_start", "edit_end", "edit_text"]
    others = [c for c in rows.columns if c not in ("text", "ids", *edit)]
    ready = rows.select(
        *[F.col(f"`{c}`") for c in others],
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("ids", F.array().cast("array<int>")).alias("ids"),
        F.col("edit_start").cast("long"),
        F.col("edit_end").cast("long"),
        "edit_text",
    )
    count = len(others)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, pc.utf8_length(batch.column(count))):
                texts, found = [], []
                for text, ids, start, end, new in zip(*(c.to_pylist() for c in part.columns[count:])):
                    ids = np.asarray(ids, np.int32)
                    if None not in (start, end, new):
                        start = min(max(start, 0), len(text))
                        end = min(max(end, start), len(text))
                        text, ids = coder(ranks).encode_edited(text, ids, start, end, new)
                    texts.append(text)
                    found.append(ids)
                columns = [*part.columns[:count], pa.array(texts, pa.string()), id_lists(found)]
                yield pa.RecordBatch.from_arrays(columns, [*others, "text", "ids"])

    return ready.mapInArrow(apply, ready.drop(*edit).schema)
