"""Periodic runs, prefix encoding and token alignment against plain versions, on
small rows made up for these tests."""

from __future__ import annotations

import base64
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from pointsieve.llm import periodic_runs, prefix_coding, token_alignment
from pointsieve.llm.byte_pairs import PATTERN

RUNS_SCHEMA = "doc_id long, text string, runs string, __row string"


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    with open(ranks, "rb") as file:
        table = {base64.b64decode(t): int(i) for t, i in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def odd_texts(seed: int, count: int) -> list[str | None]:
    chance = random.Random(seed)
    parts = ["a", "the", " ", "  ", "\n", "\t", "s", "'s", "'", "19", "é", "漢字", "при", "\U0001f600", "--", "ing", "\x1c", "　"]
    texts: list[str | None] = ["".join(chance.choices(parts, k=chance.randint(0, 40))) for _ in range(count)]
    return [*texts, None, "", " ", "<|endoftext|> <s>", "x" * 20_000, " " * 5000, "same text", "same text"]


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run by comparing all words at all lags."""
    found: dict[tuple[int, int], int] = {}
    for lag in range(1, len(words) // 4 + 1):
        i = 0
        while i + lag < len(words):
            j = i
            while j + lag < len(words) and words[j] == words[j + lag]:
                j += 1
            if j > i and j - i + lag >= max(6, 4 * lag):
                found.setdefault((i, j - i + lag), lag)
            i = j + 1
    return sorted((start, length, lag) for (start, length), lag in found.items())


def test_periodic_runs_equal_a_comparison_at_all_lags(spark):
    chance = random.Random(3)
    texts: list[str | None] = [None, "", " \n ", "a", "b " * 5, "b " * 6, "a b " * 4, "a b " * 3 + "a", "x " * 4000 + "y"]
    for _ in range(300):
        words: list[str] = []
        for _ in range(chance.randint(0, 6)):
            phrase = [f"w{chance.randrange(chance.choice([2, 4, 50]))}" for _ in range(chance.randint(1, 8))]
            words += phrase * chance.randint(1, 7)
        texts.append(chance.choice([" ", "\t\n"]).join(words))
    texts += texts[-3:]
    rows = spark.createDataFrame([(i, t, "given", "kept") for i, t in enumerate(texts)], RUNS_SCHEMA).repartition(3)
    found = periodic_runs.find_periodic_runs(rows).collect()
    assert len(found) == len(texts)
    for r in found:
        words = (texts[r["doc_id"]] or "").split()
        runs = plain_runs(words)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert (r["n_words"], [tuple(x) for x in r["runs"]]) == (len(words), runs)
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeated)
        assert r["text"] == texts[r["doc_id"]] and r["__row"] == "kept"
    assert periodic_runs.find_periodic_runs(rows.where("false")).count() == 0


def test_scan_finds_runs_in_segments_that_are_not_cut(monkeypatch):
    words = np.array([3, 1, 2] * 40 + [7] + [5] * 9 + [1, 2], np.uint64)
    whole = np.array([0]), np.array([len(words)])
    expected = [[0, 120, 3], [121, 9, 1]]
    assert periodic_runs.scan_lags(words, *whole).tolist() == expected
    assert periodic_runs.scan_lags(words, *periodic_runs.frequent_segments(words, *whole)).tolist() == expected
    monkeypatch.setattr(periodic_runs, "SUSPECTS", 1)
    assert periodic_runs.scan_lags(words, *whole).tolist() == expected


def test_prefix_encoding_equals_the_library(spark, ranks, library):
    # Every character: editions of Unicode differ in what counts as a letter.
    texts = [*odd_texts(5, 400), "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))]
    rows = spark.createDataFrame([(i, t, "given", "kept") for i, t in enumerate(texts)], "doc_id long, text string, ids string, __row string")
    found = prefix_coding.decode_by_prefixes(prefix_coding.encode_by_prefixes(rows, ranks), ranks).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == library.encode_ordinary(text) and r["decoded"] == text.encode() and r["__row"] == "kept"
    assert prefix_coding.encode_by_prefixes(rows.where("false"), ranks).count() == 0


def test_edits_equal_encoding_anew(spark, ranks, library):
    chance = random.Random(6)
    edits = []
    for i, text in enumerate(odd_texts(7, 400)):
        start, end = sorted(chance.choices(range(len(text or "") + 1), k=2))
        edits.append((i, text, library.encode_ordinary(text or ""), start, end, chance.choice(["", "a", " ", "'s", "été \n"])))
    edits += [(-1, "kept", library.encode_ordinary("kept"), None, 2, "x"), (-2, "to the end", library.encode_ordinary("to the end"), 99, 99, "ing")]
    schema = "doc_id long, text string, ids array<int>, edit_start long, edit_end long, edit_text string"
    found = {r["doc_id"]: r for r in prefix_coding.encode_edits(spark.createDataFrame(edits, schema), ranks).collect()}
    for i, text, _, start, end, new in edits:
        expected = text if start is None else (text or "")[:start] + new + (text or "")[end:]
        assert found[i]["text"] == expected and found[i]["ids"] == library.encode_ordinary(expected)


def test_table_of_last_tokens_grows_and_heals(ranks):
    chance, coder = random.Random(8), prefix_coding.coder(ranks)
    for _ in range(200):
        data, new = ("".join(chance.choices("aeinst gh", k=chance.randint(0, n))).encode() for n in (600, 9))
        start, end = sorted(chance.choices(range(len(data) + 1), k=2))
        table = prefix_coding.PrefixTable(coder, data[:end])
        table.append(data[end:])
        table.replace(start, end, new)
        assert table.last == prefix_coding.PrefixTable(coder, data[:start] + new + data[end:]).last


def plain_links(a: list[tuple[int, int]], b: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], list[str]]:
    """Links and groups of two lists of (id, end), from all pairs of tokens."""
    begin = [[0, *(end for _, end in side)] for side in (a, b)]
    links = [(i, j) for x, (i, i_end) in enumerate(a) for y, (j, j_end) in enumerate(b) if begin[0][x] < j_end and begin[1][y] < i_end]
    cuts = sorted({end for _, end in a} & {end for _, end in b})
    groups = ["|".join(",".join(str(i) for i, end in side if low < end <= high) for side in (a, b)) for low, high in zip([0, *cuts], cuts)]
    return links, groups


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT, 20, 0], ids=["all looked up", "both ways", "all joined"])
def test_alignment_equals_all_pairs_of_tokens(spark, ranks, library, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [t[:300] if t else t for t in odd_texts(9, 60)] + ["a ▁ b", "one two  three"]
    model, table = token_alignment.piece_model(pieces)
    expected, counts = {}, Counter()
    for i, text in enumerate(texts):
        sides: list[list[tuple[int, int]]] = [[], []]
        if text:
            found = (library.encode_ordinary(f" {text}"), model.encode(text))
            spelt = [[library.decode_single_token_bytes(t) for t in found[0]], [table[t].as_py() for t in found[1]]]
            if b"".join(spelt[0]) == b"".join(spelt[1]) == f" {text}".encode():
                sides = [list(zip(ids, np.cumsum([len(t) for t in own]).tolist())) for ids, own in zip(found, spelt)]
        expected[i] = (*map(len, sides), *plain_links(*sides))
        counts.update(expected[i][2])
    assert expected[len(texts) - 2][:2] == (0, 0)  # the model spells this sign as a space
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    rows = spark.createDataFrame([(i, t, "given") for i, t in enumerate(texts)], "doc_id long, text string, a_link string").repartition(4)
    links = token_alignment.link_tokens(rows, ranks, pieces)
    pairs = token_alignment.count_pairs(links)
    assert {(r["a_link"], r["b_link"]): r["n"] for r in pairs.collect()} == counts
    found = token_alignment.token_groups(links).join(token_alignment.score_links(links, pairs), "__row", "left").fillna(0).collect()
    assert len(found) == len(texts)
    for r in found:
        n_a, n_b, own, groups = expected[r["doc_id"]]
        assert (r["n_a"], r["n_b"], r["n_links"], r["n_groups"], r["groups"]) == (n_a, n_b, len(own), len(groups), ";".join(groups))
        assert (r["n_best"], r["count_sum"]) == (sum(counts[x] == most[x[1]] for x in own), sum(counts[x] for x in own))
    none = token_alignment.link_tokens(rows.where(F.lit(False)), ranks, pieces)
    assert token_alignment.score_links(none, token_alignment.count_pairs(none)).count() == 0


def test_alignment_of_words_that_never_recur_takes_little_longer_than_encoding(spark, ranks, library):
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    letters = np.random.default_rng(4).integers(97, 123, (250_000, 12), np.uint8)
    letters[:, -1] = 32
    text = letters.tobytes().decode()
    rows = spark.createDataFrame([(0, "a few words"), (1, text)], "doc_id long, text string").coalesce(1)
    token_alignment.link_tokens(rows.where("doc_id = 0"), ranks, pieces)  # starts the worker
    begin = time.perf_counter()
    library.encode_ordinary(text)
    token_alignment.piece_model(pieces)[0].encode(text)
    plain = time.perf_counter() - begin
    begin = time.perf_counter()
    token_alignment.link_tokens(rows, ranks, pieces)
    assert time.perf_counter() - begin < 2 + 3 * plain
