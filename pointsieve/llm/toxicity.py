"""Toxicity scores of texts, after undoing disguised spelling.

Writers hide words behind digits and signs ("1d10t"), spaces ("i d i o t") and
repeated letters.  Each suspicious token is seen as the output of a noisy
channel: its characters span a lattice of letters they may stand for, and the
Viterbi path under a character language model of the corpus restores the word.
A logistic model over word beginnings and whole words then scores the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointsieve.llm.storage import written
from pointsieve.llm.text_blocks import blocks, mixed, slice_prints

# Letters that a sign in the place of a letter may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "li", "+": "t",
}
SIGNS = "".join(STANDS_FOR).encode()
STEMS = (4, 5, 6, 7)  # lengths of word beginnings, in bytes
SAMPLE_DOCUMENTS = 6_000
FEATURES = 4_000
THRESHOLD = 0.3
REMEMBERED = 100_000  # restored tokens a task keeps


def _table(characters: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[[*characters]] = True
    return found


LETTERS = _table(bytes(range(97, 123)) + bytes(range(128, 256)))
SIGN = _table(SIGNS)
GAPS = _table(b" .-_*\n\t")


def character_model(texts: DataFrame) -> np.ndarray:
    """Log-probabilities of a byte after another, over all lower-cased texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(65536, np.int64)
        for batch in batches:
            for _, _, data, _ in blocks(pc.utf8_lower(batch.column(0))):
                total += np.bincount((data[:-1].astype(np.int64) << 8) | data[1:], minlength=65536)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    pairs = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    counts = np.full(65536, 0.1)
    for r in pairs:
        counts[r["pair"]] += r["n"]
    counts = counts.reshape(256, 256)
    return np.log(counts / counts.sum(1, keepdims=True))


class Restorer:
    """Finds suspicious tokens and restores the most likely words."""

    def __init__(self, model: np.ndarray):
        self.model = model
        self.words: dict[bytes, bytes] = {}

    def restore(self, token: bytes) -> bytes:
        """The best path through the letters that each character may mean."""
        paths: dict[int, tuple[float, bytes]] = {32: (0.0, b"")}
        at = 0
        while at < len(token):
            run = 1
            while at + run < len(token) and token[at + run] == token[at]:
                run += 1
            letters = STANDS_FOR.get(chr(token[at]), "").encode() or token[at : at + 1]
            repeats = [run] if run < 3 else [1, 2]
            at += run
            found: dict[int, tuple[float, bytes]] = {}
            for last, (score, word) in paths.items():
                for letter in letters:
                    for n in repeats:
                        total = score + self.model[last, letter] + (n - 1) * self.model[letter, letter]
                        if letter not in found or total > found[letter][0]:
                            found[letter] = (total, word + bytes([letter]) * n)
            paths = found
        return max((score + self.model[last, 32], word) for last, (score, word) in paths.items())[1]

    @staticmethod
    def suspicious(data: np.ndarray) -> np.ndarray:
        """Places of signs among letters, threefold letters and spaced letters."""
        d = np.concatenate([np.full(8, 32, np.uint8), data, np.full(8, 32, np.uint8)])
        letter, sign, gap = LETTERS[d], SIGN[d], GAPS[d]
        size = len(data)

        def at(mask: np.ndarray, by: int) -> np.ndarray:
            return mask[8 + by : 8 + by + size]

        inner = at(sign, 0) & at(letter, -1) & (at(letter, 1) | at(sign, 1) & (at(letter, 2) | at(sign, 2) & at(letter, 3)))
        front = at(sign, 0) & at(gap, -1) & at(letter, 1) & (at(letter, 2) | at(sign, 2))
        same = d[1:] == d[:-1]
        threefold = at(letter, 0) & at(same, 0) & at(same, 1)
        alone = (letter | sign)[1:-1] & gap[:-2] & gap[2:]
        alone = np.concatenate([[False], alone, [False]])
        spaced = at(alone, 0) & at(alone, 2) & at(alone, 4)
        return np.flatnonzero(inner | front | threefold | spaced)

    def restored(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower-cased texts with suspicious tokens replaced."""
        places = self.suspicious(data)
        if not len(places):
            return data, offsets
        text = data.tobytes()
        usable = (LETTERS | SIGN).tolist()
        gaps = GAPS.tolist()
        parts, done, changes = [], 0, []
        ends = offsets[np.searchsorted(offsets, places, "right")].tolist()
        begins = offsets[np.searchsorted(offsets, places, "right") - 1].tolist()
        for place, begin, end in zip(places.tolist(), begins, ends):
            if place < done:
                continue
            begin = max(begin, done)
            lone = (place == begin or gaps[text[place - 1]]) and (place + 1 >= end or gaps[text[place + 1]])
            first = last = place
            if lone:
                while last + 2 < end and gaps[text[last + 1]] and usable[text[last + 2]] and (last + 3 >= end or gaps[text[last + 3]]):
                    last += 2
                last += 1
                token = text[first:last:2]
            else:
                while first > begin and usable[text[first - 1]]:
                    first -= 1
                while last < end and usable[text[last]]:
                    last += 1
                # Signs after the last letter are punctuation.
                while last > place + 1 and not LETTERS[text[last - 1]]:
                    last -= 1
                token = text[first:last]
            word = self.words.get(token)
            if word is None:
                if len(self.words) >= REMEMBERED:
                    self.words.clear()
                word = self.words[token] = self.restore(token)
            parts += [text[done:first], word]
            changes.append((last, len(word) - (last - first)))
            done = last
        parts.append(text[done:])
        where, by = np.array(changes).T
        shift = np.concatenate([[0], np.cumsum(by)])
        return np.frombuffer(b"".join(parts), np.uint8), offsets + shift[np.searchsorted(where, offsets, "right")]


def word_features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fingerprints of whole words and of word beginnings of one length after
    another, each with the text it is in."""
    letter = LETTERS[data]
    edge = letter.copy()
    edge[1:] &= ~letter[:-1]
    texts = offsets[:-1][np.diff(offsets) > 0]
    edge[texts] = letter[texts]
    close = letter.copy()
    close[:-1] &= ~letter[1:]
    close[texts[1:] - 1] = letter[texts[1:] - 1]
    starts, ends = np.flatnonzero(edge), np.flatnonzero(close) + 1
    owner = np.searchsorted(offsets, starts, "right") - 1
    yield mixed(slice_prints(data, starts, ends) + np.uint64(1)), owner
    for length in STEMS:
        long = np.flatnonzero(ends - starts >= length)
        yield mixed(slice_prints(data, starts[long], starts[long] + length)), owner[long]


def _features_of(rows: DataFrame, restorer: Restorer) -> DataFrame:
    """(toxic, features) of labelled texts."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in blocks(pc.utf8_lower(batch.column(1))):
                prints, owners = zip(*word_features(*restorer.restored(data, offsets)))
                prints, owners = np.concatenate(prints), np.concatenate(owners)
                order = np.lexsort((prints, owners))
                prints, owners = prints[order].view(np.int64), owners[order]
                bounds = np.searchsorted(owners, np.arange(end - first + 1))
                found = [np.unique(prints[a:b]) for a, b in zip(bounds, bounds[1:])]
                columns = [batch.column(0).slice(first, end - first), pa.array(found, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["toxic", "features"])

    return rows.select(F.col("toxic").cast("int"), "text").mapInArrow(describe, "toxic int, features array<bigint>")


class ToxicityModel:
    """A logistic model over the presence of features; ``prints`` ascend."""

    def __init__(self, prints: np.ndarray, weights: np.ndarray, bias: float):
        self.prints, self.weights, self.bias = prints, weights, bias

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        total = np.full(len(offsets) - 1, self.bias)
        if len(self.prints) and len(data):
            for prints, owner in word_features(data, offsets):
                at = np.minimum(np.searchsorted(self.prints, prints), len(self.prints) - 1)
                hit = self.prints[at] == prints
                once = np.unique(owner[hit] * len(self.prints) + at[hit])
                total += np.bincount(once // len(self.prints), self.weights[once % len(self.prints)], len(total))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, restorer: Restorer, documents: int = SAMPLE_DOCUMENTS, seed: int = 3) -> ToxicityModel:
    """Learns from a random sample of about ``documents`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other rows are left out).
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = written(known, "labels")
    share = min(1.0, documents / max(1, known.count()))
    # About ``documents`` rows of two numbers.
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(known.sample(share, seed)), "doc_id")
    described = written(_features_of(sample, restorer), "features")
    sizes = described.agg(F.count("*").alias("all"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    toxic, clean = sizes["toxic"], sizes["all"] - sizes["toxic"]
    base = float(np.log((toxic + 0.5) / (clean + 0.5)))
    counts = described.select("toxic", F.explode("features").alias("f")).groupBy("f").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("t") + 0.5) / (clean + 1))
    best = counts.where("t >= 2").select("f", (odds * F.sqrt("t")).alias("weight")).where("weight > 0")
    chosen = np.sort([r["f"] for r in best.orderBy(F.desc("weight"), "f").limit(FEATURES).collect()]).astype(np.int64)
    if not len(chosen):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), base)
    rows = described.select("toxic", F.array_intersect("features", F.lit(chosen.tolist())).alias("f")).collect()
    truth = np.array([r["toxic"] for r in rows], float)
    owner = np.repeat(np.arange(len(rows)), [len(r["f"]) for r in rows])
    feature = np.searchsorted(chosen, np.concatenate([np.array(r["f"], np.int64) for r in rows]))
    weights, bias = np.zeros(len(chosen)), base
    for _ in range(400):
        total = np.bincount(owner, weights[feature], len(rows)) + bias
        wrong = 1 / (1 + np.exp(-np.clip(total, -500, 500))) - truth
        weights -= 0.02 * (np.bincount(feature, wrong[owner], len(weights)) + 0.3 * weights)
        bias -= 0.1 * wrong.mean()
    prints = chosen.view(np.uint64)
    order = np.argsort(prints)
    return ToxicityModel(prints[order], weights[order], float(bias))


def may_learn(doc_id: Column) -> Column:
    """Whether a document's label may be learned from; a quarter is held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 != 2


def score_toxicity(docs: DataFrame, labels: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Adds ``score``: how likely a text is toxic, from 0 to 1.

    Only the text is judged; a null or empty one gets the score of a text
    without any telling word.  Labels of held-out documents (see ``may_learn``)
    are not used.  All columns and rows stay.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    restorer_model = character_model(texts)
    model = fit_toxicity(docs, labels.where(may_learn(F.col("doc_id"))), Restorer(restorer_model), documents)
    shared = docs.sparkSession.sparkContext.broadcast((restorer_model, model))
    columns = [c for c in docs.columns if c != "score"]
    rows = docs.select(*[F.col(f"`{c}`") for c in columns], F.coalesce("text", F.lit("")).alias("__text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        characters, judgement = shared.value
        restorer = Restorer(characters)
        for batch in batches:
            found = [
                judgement.scores(*restorer.restored(data, offsets))
                for _, _, data, offsets in blocks(pc.utf8_lower(batch.column(len(columns))))
            ]
            scores = pa.array(np.concatenate([np.zeros(0), *found]))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(columns)], scores], [*columns, "score"])

    return rows.mapInArrow(judge, docs.select(*[F.col(f"`{c}`") for c in columns], F.lit(0.0).alias("score")).schema)
