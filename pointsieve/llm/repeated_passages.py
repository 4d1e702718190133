"""Passages that repeat anywhere in a corpus, and texts without the repeats.

Think of a suffix tree over words, cut at the depth of the shortest passage:
inner nodes at that depth are the passages that occur more than once.  The tree
is split into groups by a prefix that each suffix chooses from its own words,
the five-word run with the smallest hash within reach, so equal passages meet in
one group and neighbouring suffixes mostly travel together.  A node at the cut
is the fingerprint of the words on its path.  Each block of texts sends every
node once, with its first occurrence, however often the passage repeats there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.llm.text_blocks import binary_column, blocks, grams, word_prints

PREFIX_WORDS = 5
# Text whose suffixes one group should hold, on average.
GROUP_BYTES = 16 << 20
RUNS = {"docs": "<i8", "ties": "<i8", "run_doc": "<u4", "run_start": "<u4", "run_length": "<u4", "prefix": "<u4"}
NODES = {"low": "<u4", "high": "<u1"}


def _suffix_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Text, start, prefix and node of every suffix of at least ``window`` words."""
    words, bounds = word_prints(data, offsets)
    prefixes = grams(words, PREFIX_WORDS)
    nodes = grams(prefixes, window // PREFIX_WORDS, PREFIX_WORDS)
    reach, smallest = window - PREFIX_WORDS + 1, prefixes
    width = 1
    while width < reach:
        step = min(width, reach - width)
        smallest = np.minimum(smallest[:-step], smallest[step:]) if len(smallest) > step else smallest[:0]
        width += step
    counts = np.maximum(np.diff(bounds) - window + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = bounds[text] + start
    return text, start, smallest[at], nodes[at]


def _messages(docs: DataFrame, groups: int, window: int) -> DataFrame:
    names = ["group", "again", *RUNS, *NODES]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        for batch in batches:
            for first, end, data, offsets in blocks(batch.column(2)):
                number += 1
                keys, ties = (batch.column(c).slice(first, end - first).to_numpy(zero_copy_only=False) for c in (0, 1))
                text, start, prefix, node = _suffix_runs(data, offsets, window)
                by_key = np.lexsort((ties, keys))
                rank = np.empty(len(keys), np.int64)
                rank[by_key] = np.arange(len(keys))
                # Repeated rows are one document: only the first of them is compared.
                copy = np.zeros(len(keys), bool)
                copy[by_key[1:]] = (np.diff(keys[by_key]) == 0) & (np.diff(ties[by_key]) == 0)
                order = np.argsort(rank[text], kind="stable")
                order = order[~copy[text[order]]]
                text, start, prefix, node = text[order], start[order], prefix[order], node[order]
                fresh = np.zeros(len(node), bool)
                fresh[np.unique(node, return_index=True)[1]] = True
                group = np.where(fresh, (prefix % np.uint64(groups)).astype(np.int64), groups + number % groups)
                order = np.argsort(group, kind="stable")
                text, start, prefix, node, group = text[order], start[order], prefix[order], node[order], group[order]
                new = np.ones(len(text), bool)
                new[1:] = (np.diff(group) != 0) | (np.diff(text) != 0) | (np.diff(start) != 1) | (prefix[1:] != prefix[:-1])
                runs = np.flatnonzero(new)
                lengths = np.diff(np.append(runs, len(text)))
                borders = np.flatnonzero(np.diff(group[runs], prepend=-1))
                rows = []
                for a, b in zip(borders, [*borders[1:], len(runs)]):
                    own, which = np.unique(text[runs[a:b]], return_inverse=True)
                    number_of = int(group[runs[a]])
                    again = number_of >= groups
                    cut = slice(runs[a], runs[a] + int(lengths[a:b].sum()))
                    values = [keys[own], ties[own], which, start[runs[a:b]], lengths[a:b], prefix[runs[a:b]] >> np.uint64(32)]
                    values += [node[cut] & np.uint64(0xFFFFFFFF), node[cut] >> np.uint64(56)]
                    rows.append((number_of % groups, again, *(v.astype(t).tobytes() for v, t in zip(values, [*RUNS.values(), *NODES.values()]))))
                if rows:
                    kinds = [pa.int32(), pa.bool_(), *[pa.binary()] * (len(names) - 2)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    schema = "group int, again boolean, " + ", ".join(f"{n} binary" for n in names[2:])
    return docs.select("__key", "__tie", "__text").mapInArrow(send, schema)


def _later_occurrences(messages: DataFrame) -> DataFrame:
    """Starts of windows whose words also start earlier, per document and group."""

    def judge(group: pa.Table) -> pa.Table:
        parts = {n: [np.frombuffer(v, t) for v in group.column(n).to_pylist()] for n, t in (RUNS | NODES).items()}
        key = np.concatenate([d[r] for d, r in zip(parts["docs"], parts["run_doc"])])
        tie = np.concatenate([d[r] for d, r in zip(parts["ties"], parts["run_doc"])])
        flat = {n: np.concatenate(v) for n, v in parts.items()}
        lengths = flat["run_length"].astype(np.int64)
        again = np.repeat(group.column("again").to_numpy(), [len(r) for r in parts["run_doc"]])
        before = np.cumsum(lengths) - lengths
        order = np.lexsort((flat["run_start"], tie, key))
        sizes = lengths[order]
        within = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = np.repeat(before[order], sizes) + within
        run = np.repeat(order, sizes)
        start = flat["run_start"][run] + within
        node = flat["low"][at] | flat["high"][at].astype(np.uint64) << np.uint64(32) | flat["prefix"][run].astype(np.uint64) << np.uint64(40)
        _, first, which = np.unique(node, return_index=True, return_inverse=True)
        first = first[which]
        earlier = (key[run] != key[run[first]]) | (tie[run] != tie[run[first]]) | (start != start[first])
        later = np.flatnonzero(earlier | again[run])
        key, tie, start = key[run[later]], tie[run[later]], start[later].astype("<u4")
        new = np.ones(len(later), bool)
        new[1:] = (np.diff(key) != 0) | (np.diff(tie) != 0)
        borders = np.flatnonzero(new)
        starts = binary_column(start, np.append(borders, len(later)))
        return pa.table([pa.array(key[borders]), pa.array(tie[borders]), starts], ["__key", "__tie", "starts"])

    return messages.groupBy("group").applyInArrow(judge, "__key long, __tie long, starts binary")


def remove_repeated_passages(docs: DataFrame, text: str = "text", window: int = 20) -> DataFrame:
    """Replaces the text by its words outside passages that also start earlier.

    A window is ``window`` consecutive words (a multiple of five) of one
    document; every word of a window whose words also start earlier, in a
    document with a smaller ``doc_id`` or earlier in the same one, goes.  Adds
    ``n_words`` and ``n_removed``.  Kept words are joined by single spaces; a
    null text counts as empty.  A null ``doc_id`` sorts first, and rows that agree
    in ``doc_id`` and text are one document.
    """
    columns = [c for c in docs.columns if c not in (text, "n_words", "n_removed")]
    rows = docs.select(*[F.col(f"`{c}`") for c in columns], F.coalesce(F.col(text), F.lit("")).alias("__text"))
    rows = rows.withColumns({"__key": F.coalesce("doc_id", F.lit(-(2**63))), "__tie": F.xxhash64("__text")})
    size = rows.agg(F.sum(F.octet_length("__text"))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    later = _later_occurrences(_messages(rows, max(2 * partitions, size // GROUP_BYTES), window))
    later = later.groupBy("__key", "__tie").agg(F.collect_list("starts").alias("__starts"))
    joined = rows.join(later, ["__key", "__tie"], "left").select(*[F.col(f"`{c}`") for c in columns], "__text", "__starts")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, removed = [], [], []
            texts = batch.column(len(columns)).cast(pa.binary())
            for value, starts in zip(texts, batch.column(len(columns) + 1)):
                words = value.as_py().split()
                counts.append(len(words))
                if starts.is_valid:
                    at = np.concatenate([np.frombuffer(s, "<u4") for s in starts.as_py()])
                    steps = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + window, minlength=len(words) + 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(steps)[:-1] == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            added = [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(columns)], *added], [*columns, text, "n_words", "n_removed"])

    new = [F.lit("").alias(text), F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")]
    return joined.mapInArrow(clean, docs.select(*[F.col(f"`{c}`") for c in columns], *new).schema)
