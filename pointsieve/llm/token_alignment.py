"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers cut one byte string, so all ends of tokens are places in it.  An
outer join of the two columns of ends gives every place where a token of either
kind ends.  The bytes between two neighbouring places belong to one token of each
kind: a link.  Where both kinds end at once, a group closes that can be exchanged
as a whole.

All columns of a block of documents are worked on at once in Arrow: lists are
flattened, lengths summed up, ends joined, links counted.  Spark adds the blocks'
counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.llm.byte_pairs import PATTERN, encode_whole
from pointsieve.llm.prefix_coding import id_lists, read_ranks, spelt, token_table
from pointsieve.llm.storage import written
from pointsieve.llm.text_blocks import binary_column, flat_bytes, row_slices

# Pairs of tokens that hold at least one in so many links are sent to every worker;
# there can't be more of them than this.
FREQUENT = 100_000
KINDS = {"a_link": np.int32, "b_link": np.int32, "a_ends": np.bool_, "b_ends": np.bool_}
LINKS = list(KINDS)
# Bytes of text and links that are worked on at once.
BLOCK_BYTES = 1 << 18
BLOCK_LINKS = 1 << 17


@lru_cache(maxsize=2)
def rank_model(path: str) -> tuple[tiktoken.Encoding, pa.Array]:
    """An encoder by a rank file, without special tokens, and the bytes of each of its
    ids."""
    ranks = read_ranks(path)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), token_table(ranks)


@lru_cache(maxsize=2)
def piece_model(path: str) -> tuple[sentencepiece.SentencePieceProcessor, pa.Array]:
    """A sentencepiece model and the bytes of each of its ids."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return model, pa.array(tokens, pa.binary())


def _ends(ids: pa.Array, tokens: pa.Array, kind: str) -> pa.Table:
    """For each token the row it is in and the byte where it ends.  Bytes are
    counted through all rows, so that each row's ends are its own."""
    flat = pc.list_flatten(ids)
    ends = pc.cumulative_sum(pc.cast(pc.binary_length(tokens.take(flat)), pa.int64()))
    return pa.table({"end": ends, f"{kind}_row": pc.list_parent_indices(ids), f"{kind}_link": flat})


def links_of(a_ids: pa.Array, b_ids: pa.Array, a_tokens: pa.Array, b_tokens: pa.Array) -> pa.Table:
    """One row for each pair of tokens with bytes in common, in order: ``row``, both
    ids and whether either token ends with the bytes in common.  The two id lists
    of a row must stand for the same bytes."""
    a, b = _ends(a_ids, a_tokens, "a"), _ends(b_ids, b_tokens, "b")
    both = a.join(b, "end", join_type="full outer", use_threads=False).sort_by("end")
    # The token that covers a place is the next one to end.
    covering = {n: pc.fill_null_backward(both[n]) for n in ("a_link", "b_link")}
    ends = {f"{n}_ends": pc.is_valid(both[f"{n}_link"]) for n in ("a", "b")}
    return pa.table({"row": pc.fill_null_backward(both["a_row"]), **covering, **ends})


def link_tokens(docs: DataFrame, ranks: str, pieces: str, text: str = "text") -> DataFrame:
    """Encodes each whole text with a leading space by the rank file ``ranks`` (a) and
    by the sentencepiece model ``pieces`` (b), which adds that space itself, and
    links the tokens.

    Adds ``__row``, a number for the row, and four binary values with one entry for each
    link: ``a_link`` and ``b_link`` (ids of 32 bits), ``a_ends`` and ``b_ends`` (a byte that
    tells whether the token ends there).  They are empty for null and empty texts and where one tokenizer
    doesn't reproduce the text, as when the model normalises characters.  Other
    columns stay, but given columns of these names are replaced.  The result is a
    written table.
    """
    made = ["__row", *LINKS]
    others = [c for c in docs.columns if c not in (text, *made)]
    given = [F.col(f"`{c}`") for c in others]
    rows = docs.select(*given, F.monotonically_increasing_id().alias("__row"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("__text"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, b_tokens = piece_model(pieces)
        encoder, a_tokens = rank_model(ranks)
        for batch in batches:
            for part in row_slices(batch, pc.binary_length(batch.column(len(others) + 1)), BLOCK_BYTES):
                texts = part.column(len(others) + 1).to_pylist()
                a_ids = id_lists([encode_whole(encoder, f" {t}") if t else [] for t in texts])
                b_ids = id_lists(model.encode(texts, num_threads=1))
                whole = pa.array([f" {t}".encode() if t else b"" for t in texts], pa.binary())
                same = pc.and_(pc.equal(spelt(a_ids, a_tokens), whole), pc.equal(spelt(b_ids, b_tokens), whole))
                none = pa.scalar([], a_ids.type)
                a_ids, b_ids = (pc.if_else(same, ids, none) for ids in (a_ids, b_ids))
                links = links_of(a_ids, b_ids, a_tokens, b_tokens)
                counts = np.bincount(links["row"].to_numpy(), minlength=len(texts))
                bounds = np.cumsum([0, *counts])
                lists = [binary_column(links[n].to_numpy(), bounds) for n in LINKS]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *lists], [*others, *made])
                pa.default_memory_pool().release_unused()

    schema = docs.select(*given, F.lit(0).cast("long").alias("__row"), *[F.lit(b"").alias(n) for n in LINKS]).schema
    return written(rows.mapInArrow(link, schema), "token-links")


def _link_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Table]]:
    """Slices of the rows, each with a table of its links (as far as the
    batches hold them) and of the place of their row in the slice."""
    # Workers are used again: what they know for encoding only takes room now.
    rank_model.cache_clear()
    piece_model.cache_clear()
    for batch in batches:
        for part in row_slices(batch, pc.binary_length(batch.column("a_link")), 4 * BLOCK_LINKS):
            lengths = pc.binary_length(part.column("a_link")).to_numpy() // 4
            flat = {n: flat_bytes(part.column(n))[0].view(KINDS[n]) for n in LINKS if n in batch.schema.names}
            yield part, pa.table({"row": np.repeat(np.arange(len(lengths)), lengths), **flat})
            pa.default_memory_pool().release_unused()


def _grouped(values: pa.Array, bounds: np.ndarray, separator: str) -> pa.Array:
    """Strings joined within the groups that ``bounds`` sets."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values), separator)


def token_groups(links: DataFrame) -> DataFrame:
    """From ``link_tokens``: the other columns with ``n_a``, ``n_b``, ``n_groups``,
    ``n_links`` and ``groups``, the smallest groups of tokens that cover the same
    bytes, as in ``a1,a2|b1;a3|b2,b3`` (ids in order; '' without tokens)."""
    others = [c for c in links.columns if c not in LINKS]
    made = ["n_a", "n_b", "n_groups", "n_links"]

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _link_slices(batches):
            row = found["row"].to_numpy()
            ends = {n: found[f"{n}_ends"].to_numpy() for n in ("a", "b")}
            closes = ends["a"] & ends["b"]
            # Groups closed before each link: the number of the group it is in.
            group = np.cumsum(closes) - closes
            n_groups = int(closes.sum())
            sides = []
            for n in ("a", "b"):
                ids = pc.cast(found[f"{n}_link"].filter(pa.array(ends[n])).combine_chunks(), pa.string())
                bounds = np.searchsorted(group[ends[n]], np.arange(n_groups + 1))
                sides.append(_grouped(ids, bounds, ","))
            texts = pc.binary_join_element_wise(*sides, "|")
            rows = np.arange(part.num_rows + 1)
            bounds = np.searchsorted(row[closes], rows)
            counts = [np.diff(np.searchsorted(row[kept], rows)) for kept in (ends["a"], ends["b"], closes, slice(None))]
            columns = [part.column(n) for n in others]
            columns += [*map(pa.array, counts), _grouped(texts, bounds, ";")]
            yield pa.RecordBatch.from_arrays(columns, [*others, *made, "groups"])

    zeros = [F.lit(0).cast("long").alias(n) for n in made]
    return links.mapInArrow(group, links.select(*[F.col(f"`{c}`") for c in others], *zeros, F.lit("").alias("groups")).schema)


def count_pairs(links: DataFrame) -> DataFrame:
    """How many links of the whole corpus hold each pair of ids: ``a_link``,
    ``b_link``, ``n`` and ``best``, whether no other pair of that ``b_link`` has more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _link_slices(batches):
            counts = found.group_by(["a_link", "b_link"], use_threads=False).aggregate([([], "count_all")])
            yield from counts.rename_columns(["a_link", "b_link", "n"]).to_batches()

    partial = links.select("a_link", "b_link").mapInArrow(count, "a_link int, b_link int, n long")
    pairs = written(partial.groupBy("a_link", "b_link").agg(F.sum("n").alias("n")), "token-pairs")
    most = pairs.groupBy("b_link").agg(F.max("n").alias("most"))
    return written(pairs.join(most, "b_link").select("a_link", "b_link", "n", (F.col("n") == F.col("most")).alias("best")), "token-pair-counts")


def score_links(links: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each ``__row`` with links: ``n_best``, how many of its links are the most
    frequent ones of their ``b_link``, and ``count_sum``, the sum over its links of how
    often the pair is linked in the corpus.

    The most frequent pairs, whose number is bounded, are looked up where the links
    are.  Only links of rarer pairs, none of which holds many, are joined.
    """
    total = pairs.agg(F.sum("n")).first()[0] or 0
    often = pairs.where(F.col("n") * FREQUENT >= total).toArrow()
    packed = np.array(often["a_link"], np.int64) << 32 | np.array(often["b_link"], np.int64)
    known = links.sparkSession.sparkContext.broadcast((packed, np.array(often["n"], np.int64), np.array(often["best"], bool)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed, counts, best = known.value
        for part, found in _link_slices(batches):
            row = part.column("__row").take(found["row"].combine_chunks())
            pair = found["a_link"].to_numpy().astype(np.int64) << 32 | found["b_link"].to_numpy()
            at = pc.index_in(pa.array(pair), pa.array(packed))
            here = pc.is_valid(at)
            at = at.drop_null().to_numpy()
            own = pa.table({"row": row.filter(here), "n_best": best[at].astype(np.int64), "count_sum": counts[at]})
            own = own.group_by("row", use_threads=False).aggregate([("n_best", "sum"), ("count_sum", "sum")])
            # No pair has negative ids, and rows with different ones spread over the tasks.
            spread = pa.array((-1 - own["row"].to_numpy() % (1 << 30)).astype(np.int32))
            columns = [own["row"], spread, spread, pa.nulls(len(own), pa.int64()), own["n_best_sum"], own["count_sum_sum"]]
            yield from pa.table(columns, schema).to_batches()
            rare = pa.table({"row": row, "a": found["a_link"], "b": found["b_link"]}).filter(pc.invert(here))
            rare = rare.group_by(["row", "a", "b"], use_threads=False).aggregate([([], "count_all")])
            nothing = pa.nulls(len(rare), pa.int64())
            yield from pa.table([rare["row"], rare["a"], rare["b"], rare["count_all"], nothing, nothing], schema).to_batches()

    long, int_ = pa.int64(), pa.int32()
    names = ["__row", "a_link", "b_link", "links", "n_best", "count_sum"]
    schema = pa.schema(list(zip(names, [long, int_, int_, long, long, long])))
    partial = links.select("__row", "a_link", "b_link").mapInArrow(
        score, "__row long, a_link int, b_link int, links long, n_best long, count_sum long"
    )
    joined = partial.join(pairs, ["a_link", "b_link"], "left")
    return joined.groupBy("__row").agg(
        F.sum(F.coalesce("n_best", F.when(F.col("best"), F.col("links")).otherwise(0))).alias("n_best"),
        F.sum(F.coalesce("count_sum", F.col("links") * F.col("n"))).alias("count_sum"),
    )
