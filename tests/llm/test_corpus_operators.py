"""Corpus operators against brute force, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from pointsieve.llm import (
    byte_pairs,
    chat,
    exact_duplicates,
    fingerprints,
    packing,
    private_data,
    repeated_passages,
    similar_documents,
    token_files,
    toxicity,
)
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, __row string"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def corpus(seed: int = 1) -> list[tuple]:
    """Random texts with copies, near copies, shared passages and odd rows."""
    chance = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["don't", "\u00e9t\u00e9", "\u6f22", "A", "a"]
    base = [chance.choices(words, k=chance.randint(1, 120)) for _ in range(40)]
    texts = [" ".join(b) for b in base]
    for b in base[:15]:
        edited = list(b)
        edited[chance.randrange(len(b))] = "new"
        texts += ["  ".join(b), " ".join(edited), " ".join(base[20][:60] + b)]
    texts += [None, "", " \n\t", "one", "x" * 30_000, "a " * 3000, "  two  spaces\n\n end ", "<|endoftext|> kept", "one"]
    return [(i, t, "extra") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(5).cache()


def test_codec_equals_the_tokenizers_library(docs, vocabulary):
    reference = Tokenizer.from_file(vocabulary)
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, vocabulary), vocabulary).collect()
    texts = {i: t or "" for i, t, _ in corpus()}
    assert len(rows) == len(texts)
    for r in rows:
        expected = reference.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == expected
        assert r["decoded"] == texts[r["doc_id"]]


@pytest.mark.parametrize("run", [" " * 1_200_000, "\n" * 1_200_000, "\u3000 " * 600_000], ids=["spaces", "lines", "wide"])
def test_codec_takes_long_white_space(vocabulary, run):
    encode = Tokenizer.from_file(vocabulary).encode
    for text in (run, f"a{run}b", f"a {run}<|endoftext|>{run}\n1 end", f"{run}'s"):
        data = np.frombuffer(text.encode(), np.uint8)
        ids, offsets = byte_pairs.codec(vocabulary).encode(data, np.array([0, len(data)]))
        assert offsets.tolist() == [0, len(ids)]
        assert ids.tolist() == encode(text, add_special_tokens=False).ids


def test_codec_forgets_long_pieces(vocabulary):
    own, encode = byte_pairs.BytePairCodec(vocabulary), Tokenizer.from_file(vocabulary).encode
    chance = random.Random(13)
    for _ in range(6):
        text = "short words " + "".join(chance.choices("абвгдежз ", k=20_000)) + " again"
        data = np.frombuffer(text.encode(), np.uint8)
        ids, _ = own.encode(data, np.array([0, len(data)]))
        assert ids.tolist() == encode(text, add_special_tokens=False).ids
        assert len(own.known_ids) < 100


def test_exact_duplicates(docs):
    groups: dict[str, list] = {}
    plain = {i: re.sub(r"[ \t-\r]", "", t or "") for i, t, _ in corpus()}
    for i, t, _ in corpus():
        groups.setdefault(plain[i], []).append((-len(t or ""), i))
    for r in exact_duplicates.find_exact_duplicates(docs).collect():
        own = groups[plain[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (min(own)[1], len(own), min(own)[1] == r["doc_id"])
        assert r["text_sha256"] == hashlib.sha256(plain[r["doc_id"]].encode()).hexdigest()


def test_one_of_fully_repeated_rows_stays(spark):
    rows = spark.createDataFrame([(1, "same", ""), (1, "same", ""), (None, "same", "")], SCHEMA)
    found = exact_duplicates.find_exact_duplicates(rows).collect()
    assert sorted(r["kept"] for r in found) == [False, False, True] and {r["keep_id"] for r in found} == {1}


def test_golomb_codes_round_trip():
    values = np.sort(np.random.default_rng(1).integers(0, 1 << 40, 500))
    values[3] = values[2]
    assert (exact_duplicates.golomb_decode(exact_duplicates.golomb_encode(values, 1 << 40), 500, 1 << 40) == values).all()


def groups_by_all_pairs(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Number of shingles and smallest linked id of each text, from every pair."""
    sets = {}
    for i, t in texts.items():
        words = re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0]
    label = {i: i for i in sets}
    while any(label[a] != label[b] for a, b in links):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_similar_documents_match_all_pairs(docs):
    expected = groups_by_all_pairs({i: t for i, t, _ in corpus()})
    found = similar_documents.group_similar_documents(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected
    assert sum(r["kept"] for r in found) == len({c for _, c in expected.values()})


def test_family_of_edits_without_a_central_text(spark, monkeypatch):
    """Copies about as far apart as the limit, dealt to several blocks."""
    monkeypatch.setattr(similar_documents, "BLOCK", 16)
    chance = random.Random(4)
    base = [f"w{i}" for i in range(200)]
    texts = {}
    for i in range(90):
        edited = list(base)
        for place in chance.sample(range(200), 4):
            edited[place] = f"new{i}"
        texts[i] = " ".join(edited)
    expected = groups_by_all_pairs(texts)
    assert 10 < len({c for _, c in expected.values()}) < 80
    found = similar_documents.group_similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == expected


def test_repeated_passages(docs):
    seen, expected = set(), {}
    for i, t, _ in corpus():
        words = (t or "").encode().split()
        gone = [False] * len(words)
        for s in range(len(words) - 19):
            window = tuple(words[s : s + 20])
            if window in seen:
                gone[s : s + 20] = [True] * 20
            seen.add(window)
        expected[i] = (b" ".join(w for w, g in zip(words, gone) if not g).decode(), sum(gone))
    found = repeated_passages.remove_repeated_passages(docs).collect()
    assert {r["doc_id"]: (r["text"], r["n_removed"]) for r in found} == expected


def test_repeated_rows_keep_their_text(spark):
    once = " ".join(f"w{i}" for i in range(50))
    again = " ".join(f"w{i}" for i in range(10, 40))
    rows = spark.createDataFrame([(1, once, ""), (1, once, ""), (None, None, ""), (2, again, ""), (2, again, "")], SCHEMA)
    for partitions in (1, 5):
        found = repeated_passages.remove_repeated_passages(rows.repartition(partitions)).collect()
        assert sorted((r["doc_id"] or 0, r["text"], r["n_removed"]) for r in found) == [(0, "", 0), *[(1, once, 0)] * 2, *[(2, "", 30)] * 2]


def test_packing_places_every_id_once(docs, vocabulary):
    encode = Tokenizer.from_file(vocabulary).encode
    pieces = packing.pack_documents(docs, vocabulary, size=64).collect()
    joined: dict[int, list] = {}
    for p in sorted(pieces, key=lambda p: p["start"]):
        joined.setdefault(p["doc_id"], []).extend(np.frombuffer(p["ids"], "<u4").tolist())
    assert joined == {i: [*encode(t or "", add_special_tokens=False).ids, 0] for i, t, _ in corpus()}
    sequences: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert all(n == 64 or n & (n - 1) == 0 for n in sequences.values())


def test_token_files(spark, docs, vocabulary):
    encode = Tokenizer.from_file(vocabulary).encode
    path = token_files.write_token_files(docs, vocabulary)
    start = 0
    for r in token_files.read_token_files(spark.read.parquet(path)).orderBy("doc_id").collect():
        expected = [*encode(corpus()[r["doc_id"]][1] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(r["ids"], "<u4").tolist() == expected and r["start"] == start
        start += len(expected)


def test_wavelet_matrix_answers_without_unpacking():
    ids = np.random.default_rng(2).integers(0, 37, 700).astype(np.uint32)
    matrix = token_files.WaveletMatrix.of(ids)
    assert (matrix.to_ids() == ids).all()
    assert [matrix.access(i) for i in range(0, 700, 13)] == ids[::13].tolist()
    assert matrix.count(5, 300) == (ids[:300] == 5).sum() and matrix.count(64) == 0
    assert [matrix.locate(5, k) for k in range(matrix.count(5))] == np.flatnonzero(ids == 5).tolist()


def test_fingerprints_follow_likeness(docs):
    rows = fingerprints.compare_with_edited(docs).select(
        "doc_id", "own", "edited", fingerprints.likeness(F.col("own"), F.col("own")).alias("self")
    )
    texts = [t or "" for _, t, _ in corpus()]
    for r in rows.collect():
        own, following = texts[r["doc_id"]], texts[(r["doc_id"] + 1) % len(texts)]
        assert r["self"] == 1.0
        assert r["edited"] == own[: len(own) - len(own) // 2] + following[: len(own) // 2]


def test_every_document_has_a_next_one(spark):
    chance = random.Random(6)
    wide = {chance.randrange(-(2**63), 2**63): f"text {i}" for i in range(300)}
    near = {2**62 + i: f"near {i}" for i in range(300)}
    for texts in (wide, near):
        ids = sorted(texts)
        rows = fingerprints.with_next(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), ["text"]).collect()
        assert {r["doc_id"]: r["next_text"] for r in rows} == {a: texts[b] for a, b in zip(ids, [*ids[1:], ids[0]])}


def test_documents_with_one_key_follow_each_other(spark):
    texts = [f"text {i}" for i in range(500)]
    rows = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    found = fingerprints.with_next(rows, ["text"], derived={"task": F.spark_partition_id()}).collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    following = {r["text"]: r["next_text"] for r in found}
    at, seen = texts[0], set()
    while at not in seen:
        seen.add(at)
        at = following[at]
    assert len(found) == len(seen) == 500 and len({r["task"] for r in found}) > 1


def test_private_data_and_redaction(spark):
    # Made-up personal data.
    text = "mail a.b@c-d.example.com, at 10.0.0.1 or 999.1.1.1, card 4111 1111 1111 1111, call +1 (555) 010-9999."
    rows = spark.createDataFrame([(1, text, ""), (2, None, ""), (3, "", "")], SCHEMA)
    found = private_data.find_private_data(rows)
    found = found.withColumn("clean", private_data.redacted(F.col("text"), F.col("spans"))).orderBy("doc_id").collect()
    assert found[0]["clean"] == "mail [EMAIL], at [IP] or 999.1.1.1, card [CARD], call [PHONE]."
    assert [r["clean"] for r in found[1:]] == [None, ""]


def test_toxicity_sees_through_disguise(spark):
    chance = random.Random(3)
    plain = [f"{a}{b}{c}" for a in "bdlm" for b in "aeio" for c in ("ren", "sta", "lin")]
    # Made-up labels: a text with the invented insult is toxic.
    texts = [(i, " ".join(chance.choices(plain, k=30) + ["grumblo"] * (i % 4 == 0)), "") for i in range(400)]
    asked = ["gr1mblo", "you gruuuumblo", "you g r u m b l 0", "you grumbl0", plain[0], None, ""]
    docs = spark.createDataFrame([*texts, *((1000 + i, t, "") for i, t in enumerate(asked))], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all(scores[1000 + i] >= toxicity.THRESHOLD for i in (1, 2, 3))
    assert all(scores[1000 + i] < toxicity.THRESHOLD for i in (4, 5, 6))


def test_chat_perspectives(spark):
    # Made-up chat turns.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello <|im_end|>"), (1, 3, None, None)]
    rows = chat.render_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = {r["speaker"]: r for r in rows.collect()}
    assert set(found) == {"ann", "bob", "unknown"}
    bob = found["bob"]
    assert [bob["rendered"][s["start"] : s["end"]] for s in bob["trained"]] == ["Hello <im_end>"]
    assert "<|im_start|>user name=ann\nHi<|im_end|>" in bob["rendered"]


def test_empty_tables(spark, vocabulary):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        byte_pairs.encode_texts(none, vocabulary), exact_duplicates.find_exact_duplicates(none),
        similar_documents.group_similar_documents(none), repeated_passages.remove_repeated_passages(none),
        packing.pack_documents(none, vocabulary), fingerprints.compare_with_edited(none),
        private_data.find_private_data(none), toxicity.score_toxicity(none, labels),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_alike_sets_share_as_many_signatures_as_stated():
    chance = np.random.default_rng(12)
    none = np.zeros(0, np.uint64)
    for _ in range(2000):
        common, own, other = (chance.integers(0, n) for n in (400, 60, 60))
        values = np.unique(chance.integers(0, 1 << 62, common + own + other, dtype=np.uint64))
        a, b = values[chance.permutation(len(values))][: common + own], None
        b = np.concatenate([a[:common], np.setdiff1d(values, a)])
        both = len(np.intersect1d(a, b))
        if 100 * both < similar_documents.ALIKE * (len(a) + len(b) - both) or not both:
            continue
        (first, rare), (second, _) = (similar_documents.signatures(np.sort(s), none) for s in (a, b))
        least = similar_documents.least_shared(np.array([len(a)]), np.array([len(b)]))[0]
        assert rare and len(np.intersect1d(first, second)) >= least
