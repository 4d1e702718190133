"""Groups of near-duplicate documents: an exact Jaccard join of shingle sets.

Sets are joined on signatures of their prefixes in an order that puts rare
shingles first.  Two sets that are alike enough share a shingle in their
prefixes.  A rare shingle is a signature by itself.  Frequent ones are dealt to
classes and indexed as pairs within a class, for which prefixes are extended by
one shingle for each class.

Whoever shares a signature is compared with one representative, so a group of
any size costs one comparison a member.  Jaccard distance obeys the triangle
inequality: distances to the representative rule out most pairs that are left,
and what they don't rule out is compared too, unless already linked.  Small
bitmaps, then ones that grow with the set, bound the distance of a pair from
below, so whole sets are fetched only for pairs that may be alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.lookup import look_up
from pointsieve.llm.storage import numbered, written
from pointsieve.llm.text_blocks import blocks, grams, mixed, word_prints
from pointsieve.operators.components import cell_components
from pointsieve.session import bounded_broadcast

WORDS = 5
ALIKE = 75  # percent
CLASSES = 16
# Sets with fewer shingles may share too few for pairs; up to SMALL a set also
# offers its frequent shingles singly, as partners of such sets must.
SMALL = -(-((CLASSES + 1) * 100 // ALIKE + 1) * 100 // ALIKE) + 1
# A shingle is frequent when it occurs about once in so many documents.
FREQUENT_PER = 4000
BITMAP_BITS = 1024
LIMIT = 1 - ALIKE / 100 + 1e-9
GROUP_BYTES = 64 << 20
# Sets with a common signature that meet in one task.
BLOCK = 512


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Sorted distinct shingle fingerprints of each text; a text of fewer words
    has one shingle, a text without words none."""
    words, bounds = word_prints(data, offsets, lower=True)
    found = grams(words, WORDS)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= WORDS:
            yield np.unique(found[a : b - WORDS + 1])
        elif b > a:
            yield grams(words[a:b], b - a) + np.uint64(b - a)
        else:
            yield np.zeros(0, np.uint64)


def signatures(shingles: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, bool]:
    """Signatures of a set, of which sets that are alike share at least one, and
    whether they are all rare shingles."""
    at = np.searchsorted(frequent, shingles)
    common = np.append(frequent, np.uint64(0))[at] == shingles
    ordered = np.concatenate([shingles[~common], shingles[common]])
    n, rare = len(shingles), len(shingles) - int(common.sum())
    prefix = n + (-n * ALIKE // 100) + 1
    if prefix <= rare:
        return ordered[:prefix], True
    often = ordered[rare : prefix + CLASSES]
    found = [ordered[:rare]]
    if n <= SMALL:
        found.append(often)
    kind = often % np.uint64(CLASSES)
    for c in range(CLASSES):
        own = often[kind == c]
        a, b = np.triu_indices(len(own), 1)
        found.append(mixed(own[a] * np.uint64(3) + mixed(own[b])))
    return np.concatenate(found), False


def least_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many signatures two sets of these sizes share at least if they are alike
    and all their signatures are rare shingles.

    Alike sets have at least ALIKE / (100 + ALIKE) of their sizes in common, and what
    only one of them has can push no more common shingles out of a prefix.  Two less,
    as shortened signatures may fall together.
    """
    common = -(-(a + b) * ALIKE // (100 + ALIKE))
    return np.maximum(common + (-np.maximum(a, b) * ALIKE // 100) - 1, 1)


def parity_bitmap(shingles: np.ndarray, bits: int = BITMAP_BITS) -> np.ndarray:
    """Parities of the counts of shingles that fall on each bit.  Two bitmaps
    differ in no more bits than their sets do in shingles."""
    odd = np.bincount((shingles >> np.uint64(20)) % np.uint64(bits), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def wide_bitmap(shingles: np.ndarray) -> np.ndarray | None:
    """A bitmap of a power of two of bits, at least two a shingle; none for sets
    that a small bitmap serves as well."""
    bits = 1 << (2 * len(shingles) - 1).bit_length() if len(shingles) else 0
    return parity_bitmap(shingles, bits) if bits > BITMAP_BITS else None


def frequent_shingles(texts: DataFrame, documents: int) -> np.ndarray:
    """Shingles of about one in FREQUENT_PER documents or more.

    At most FREQUENT_PER times the mean number of words, whatever the corpus.
    Blocks report only what they see twice, repeats within a text and runs across
    two texts included: the choice sets the speed of the join and never its result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0)):
                found = np.sort(grams(word_prints(data, offsets, lower=True)[0], WORDS))
                heads = np.flatnonzero(np.diff(found, prepend=~found[:1]))
                counts = np.diff(np.append(heads, len(found)))
                often = counts > 1
                columns = [pa.array(found[heads[often]].view(np.int64)), pa.array(counts[often])]
                yield pa.RecordBatch.from_arrays(columns, ["shingle", "n"])

    seen = texts.select("__text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    often = seen.where(F.col("n") >= max(20, documents // FREQUENT_PER)).select("shingle").toArrow()
    return np.sort(often.column(0).to_numpy().view(np.uint64))


def _short(prints: np.ndarray, groups: int) -> np.ndarray:
    """Signatures as their group and half of their bits.  Two that fall together
    only bring sets to compare that aren't alike."""
    return prints % np.uint64(groups) << np.uint64(32) | prints >> np.uint64(32)


def _indexed(rows: DataFrame, frequent: np.ndarray, groups: int) -> DataFrame:
    """One table of three kinds of rows: documents (with ``set``), signatures for
    the owner ``group`` and members that share a signature within a block."""
    kinds = {
        "key": pa.int64(), "tie": pa.int64(), "size": pa.int64(), "rare": pa.bool_(), "set": pa.int64(), "bits": pa.list_(pa.int64()),
        "wide": pa.list_(pa.int64()), "group": pa.int32(),
        "prints": pa.binary(), "sets": pa.binary(), "signature": pa.int64(), "member": pa.int64(),
    }
    shared = rows.sparkSession.sparkContext.broadcast(frequent)

    def batch_of(count: int, **columns) -> pa.RecordBatch:
        made = [pa.array(columns[n], k) if n in columns else pa.nulls(count, k) for n, k in kinds.items()]
        return pa.RecordBatch.from_arrays(made, list(kinds))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in blocks(batch.column(2)):
                found = [*shingle_sets(data, offsets)]
                sizes = np.array([len(s) for s in found])
                names = np.array([int(mixed(mixed(s).sum(keepdims=True))[0]) if len(s) else 0 for s in found], np.uint64)
                keys, ties = (batch.column(c).slice(first, end - first) for c in (0, 1))
                bitmaps = {"bits": [parity_bitmap(s) for s in found], "wide": [wide_bitmap(s) for s in found]}
                _, distinct, which = np.unique(names, return_index=True, return_inverse=True)
                offered, rare = zip(*(signatures(found[i], shared.value) for i in distinct))
                rare = np.array(rare)[which]
                yield batch_of(len(found), key=keys, tie=ties, size=sizes, rare=rare, set=names.view(np.int64), **bitmaps)
                if not sizes.any():
                    continue
                prints = _short(np.concatenate(offered), groups)
                sets = np.repeat(names[distinct].view(np.int64), [len(o) for o in offered])
                order = np.lexsort((sets, prints))
                prints, sets = prints[order], sets[order]
                leads = np.ones(len(prints), bool)
                leads[1:] = prints[1:] != prints[:-1]
                heads = np.flatnonzero(leads)
                several = np.repeat(np.diff(np.append(heads, len(prints))) > 1, np.diff(np.append(heads, len(prints))))
                if several.any():
                    kept = np.flatnonzero(several)
                    yield batch_of(len(kept), signature=prints[kept].view(np.int64), member=sets[kept])
                prints, sets = prints[heads], sets[heads]
                group = (prints >> np.uint64(32)).astype(np.int32)
                codes = prints.astype(np.uint32)
                borders = np.flatnonzero(np.diff(group, prepend=-1))
                cuts = [slice(a, b) for a, b in zip(borders, [*borders[1:], len(group)])]
                yield batch_of(
                    len(cuts), group=group[borders], prints=[codes[c].tobytes() for c in cuts], sets=[sets[c].tobytes() for c in cuts]
                )

    schema = (
        "key long, tie long, size long, rare boolean, set long, bits array<bigint>, wide array<bigint>, group int, prints binary, sets binary, "
        "signature long, member long"
    )
    return rows.select("__key", "__tie", "__text").mapInArrow(index, schema)


def _meetings(messages: DataFrame) -> DataFrame:
    """Sets of different blocks that share a signature."""

    def meet(group: pa.Table) -> pa.Table:
        own = np.uint64(group.column("group")[0].as_py()) << np.uint64(32)
        prints = np.concatenate([np.frombuffer(v, np.uint32) for v in group.column("prints").to_pylist()]) | own
        sets = np.concatenate([np.frombuffer(v, np.int64) for v in group.column("sets").to_pylist()])
        order = np.lexsort((sets, prints))
        prints, sets = prints[order], sets[order]
        new = np.ones(len(prints), bool)
        new[1:] = (prints[1:] != prints[:-1]) | (sets[1:] != sets[:-1])
        prints, sets = prints[new], sets[new]
        heads = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
        sizes = np.diff(np.append(heads, len(prints)))
        kept = np.flatnonzero(np.repeat(sizes > 1, sizes))
        columns = [prints.view(np.int64)[kept], sets[kept]]
        return pa.table([pa.array(c) for c in columns], ["signature", "member"])

    return messages.groupBy("group").applyInArrow(meet, "signature long, member long")


def _represented(members: DataFrame) -> DataFrame:
    """Chooses as ``hub`` of each signature the set that shares most signatures
    with others: of edited copies, mostly the text they come from."""
    shared = members.groupBy("member").agg(F.count("*").alias("shared"))
    rows = members.select("signature", "member").join(shared, "member")
    hubs = rows.groupBy("signature").agg(F.max(F.struct("shared", "member")).alias("best"))
    return rows.join(hubs, "signature").select("signature", "member", F.col("best.member").alias("hub"))


def _whole_sets(wanted: DataFrame, rows: DataFrame) -> DataFrame:
    """Shingles of the named sets, from the text of one document each."""
    places = wanted.select("set", F.col("key").alias("__key"), F.col("tie").alias("__tie"))
    texts = rows.select("__key", "__tie", "__text").join(bounded_broadcast(places), ["__key", "__tie"])

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in blocks(batch.column(1)):
                found = [s.view(np.int64) for s in shingle_sets(data, offsets)]
                columns = [batch.column(0).slice(begin, end - begin), pa.array(found, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["set", "shingles"])

    sets = texts.select("set", "__text").mapInArrow(sets_of, "set long, shingles array<bigint>")
    return written(sets.dropDuplicates(["set"]), "sets")


def _least_distance(a_size: Column, b_size: Column, differ: Column) -> Column:
    """A lower bound of the Jaccard distance of two sets whose bitmaps differ in
    ``differ`` bits."""
    apart = F.greatest(differ, F.abs(a_size - b_size))
    return 2 * apart / (a_size + b_size + apart)


def _folded(bitmap: Column, other: Column) -> Column:
    """A wide bitmap at half its length if ``other`` is shorter.  Sets that may be
    alike have bitmaps of one length or of neighbouring ones."""
    half = F.size(other)
    halves = F.zip_with(F.slice(bitmap, 1, half), F.slice(bitmap, half + 1, half), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(bitmap) > half, halves).otherwise(bitmap)


def _bounded(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Adds to pairs (member, hub) a lower bound ``least`` of their distance."""

    def with_bitmaps(pairs: DataFrame, bitmap: str) -> DataFrame:
        for n in ("member", "hub"):
            own = nodes.select(F.col("set").alias(n), F.col("size").alias(f"{n}_size"), F.col(bitmap).alias(f"{n}_bits"))
            pairs = pairs.join(own, n)
        return pairs

    a, b = F.col("member_bits"), F.col("hub_bits")
    sizes = F.col("member_size"), F.col("hub_size")
    differ = reduce(lambda x, y: x + y, [F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(BITMAP_BITS // 64)])
    first = written(with_bitmaps(pairs, "bits").select("member", "hub", _least_distance(*sizes, differ).alias("least")), "bounded")
    bits = F.zip_with(_folded(a, b), _folded(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.coalesce(F.aggregate(bits, F.lit(0), lambda total, n: total + n), F.lit(0))
    close = with_bitmaps(first.where(F.col("least") <= LIMIT), "wide")
    close = close.select("member", "hub", F.greatest("least", _least_distance(*sizes, differ)).alias("least"))
    return written(close.unionByName(first.where(F.col("least") > LIMIT)), "bounded-closer")


def _compared(pairs: DataFrame, nodes: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """Adds to pairs (member, hub) of set names whether they are ``linked`` and
    bounds of their distance, ``least`` and ``most``."""
    bounded = _bounded(pairs, nodes)
    maybe = bounded.where(F.col("least") <= LIMIT)
    wanted = maybe.select(F.explode(F.array("member", "hub")).alias("set")).distinct()
    sets = _whole_sets(nodes.join(wanted, "set", "left_semi"), rows)
    a, b = (sets.select(F.col("set").alias(n), F.col("shingles").alias(f"{n}_set")) for n in ("member", "hub"))
    both = F.size(F.array_intersect("member_set", "hub_set"))
    exact = maybe.join(a, "member").join(b, "hub")
    exact = exact.select("member", "hub", both.alias("both"), (F.size("member_set") + F.size("hub_set") - both).alias("either"))
    distance = 1 - F.col("both") / F.col("either")
    exact = exact.select("member", "hub", distance.alias("least"), distance.alias("most"), (100 * F.col("both") >= ALIKE * F.col("either")).alias("linked"))
    far = bounded.where(F.col("least") > LIMIT).select("member", "hub", "least", F.lit(1.0).alias("most"), F.lit(False).alias("linked"))
    return written(exact.unionByName(far), name)


def _components(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    edges = pairs.where("linked").select(F.col("member").alias("src"), F.col("hub").alias("dst"))
    return cell_components(edges, nodes.select(F.col("set").alias("cell")), []).select(F.col("cell").alias("set"), "comp")


def _torn_members(members: DataFrame, compared: DataFrame, components: DataFrame, nodes: DataFrame) -> DataFrame:
    """Members of signatures whose sets are not all in one component, with their
    distances to the representative.  The representative itself has been compared
    with all."""
    rows = members.where("member <> hub").join(components.withColumnRenamed("set", "member"), "member")
    torn = rows.groupBy("signature").agg(F.min("comp").alias("low"), F.max("comp").alias("high"), F.count("*").alias("n")).where("low < high")
    rows = rows.join(torn.select("signature", "n"), "signature")
    rows = rows.join(compared.select("member", "hub", "least", "most"), ["member", "hub"])
    return rows.join(nodes.select(F.col("set").alias("member"), "size", "rare", "bits"), "member")


def _open_pairs(torn: DataFrame, groups: int) -> DataFrame:
    """Pairs with a common signature that may be alike as far as links, distances
    to their representative, sizes and bitmaps tell.

    Members of a signature are dealt to blocks of about BLOCK, and each pair of
    blocks meets in a task of its own, which hands on only the pairs left open.  A pair
    must be left open by as many signatures as alike sets of its sizes share.
    """
    blocks_of = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("member"), blocks_of)
    dealt = torn.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks_of - 1)))
    meeting = F.xxhash64("signature", F.least("own", "other"), F.greatest("own", "other"))
    dealt = dealt.select(
        F.pmod(meeting, F.lit(groups)).alias("group"), meeting.alias("meeting"), "member", "comp", "least", "most", "size", "rare", "bits",
        "own", (F.col("own") == F.col("other")).alias("alone"),
    )

    def meet(group: pa.Table) -> pa.Table:
        columns = {n: group.column(n).to_numpy() for n in ("meeting", "member", "comp", "least", "most", "size", "rare", "own", "alone")}
        order = np.lexsort((columns["member"], columns["meeting"]))
        columns = {n: c[order] for n, c in columns.items()}
        bits = group.column("bits").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(order), -1)[order]
        meeting, member, comp, least, most, size, rare, block, alone = columns.values()
        found = [np.zeros((0, 3), np.int64)]
        at, step = np.arange(len(order)), 0
        while len(at):  # each row with the one ``step`` places further on in its meeting
            step += 1
            at = at[at + step < len(order)]
            at = at[meeting[at] == meeting[at + step]]
            a, b = at, at + step
            fits = (comp[a] != comp[b]) & (alone[a] | (block[a] != block[b]))
            fits &= np.maximum(least[a] - most[b], least[b] - most[a]) <= LIMIT
            a, b = a[fits], b[fits]
            apart = np.maximum(np.bitwise_count(bits[a] ^ bits[b]).sum(1, dtype=np.int64), np.abs(size[a] - size[b]))
            close = 2 * apart <= LIMIT * (size[a] + size[b] + apart)
            a, b = a[close], b[close]
            shared = np.where(rare[a] & rare[b], least_shared(size[a], size[b]), 1)
            found.append(np.stack([np.maximum(member[a], member[b]), np.minimum(member[a], member[b]), shared], 1))
        pairs, counts = np.unique(np.concatenate(found), axis=0, return_counts=True)
        return pa.table([*map(pa.array, np.ascontiguousarray(pairs.T)), pa.array(counts)], ["member", "hub", "shared", "n"])

    pairs = dealt.groupBy("group").applyInArrow(meet, "member long, hub long, shared long, n long")
    pairs = pairs.groupBy("member", "hub").agg(F.sum("n").alias("n"), F.max("shared").alias("shared"))
    return pairs.where("n >= shared").select("member", "hub")


def group_similar_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``n_shingles``, ``component_id`` and ``kept`` to every row.

    Texts are compared by their distinct runs of five words, ignoring the case
    of A-Z; documents with at least 75 % of their shingles in common are linked.
    ``component_id`` is the smallest ``doc_id`` that links lead to.  One row of each
    component is ``kept``: the one with that id (of several, any one text).
    Documents without words are linked with nothing.  A null ``doc_id`` sorts
    first; rows that agree in ``doc_id`` and text share one result.
    """
    docs, original = numbered(docs.drop("n_shingles", "component_id", "kept"))
    texts, keys = F.col(original[text]), F.col(original["doc_id"])
    rows = docs.withColumns({"__text": F.coalesce(texts, F.lit("")), "__key": F.coalesce(keys, F.lit(-(2**63)))})
    rows = rows.withColumn("__tie", F.xxhash64("__text"))
    total = rows.agg(F.count("*").alias("n"), F.sum(F.octet_length("__text")).alias("size")).first()
    groups = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), (total["size"] or 0) // GROUP_BYTES)
    index = written(_indexed(rows, frequent_shingles(rows, total["n"]), groups), "index")
    documents = index.where("size is not null").select("key", "tie", "size", "rare", "set", "bits", "wide")
    local = index.where("signature is not null").select("signature", "member")
    meetings = _meetings(index.where("group is not null").select("group", "prints", "sets"))
    members = written(meetings.unionByName(local).distinct(), "members")

    first = F.min(F.struct("key", "tie", "size", "rare", "bits", "wide"))
    involved = members.select(F.col("member").alias("set")).distinct()
    nodes = documents.groupBy("set").agg(first.alias("first")).join(involved, "set", "left_semi").select("set", "first.*")
    nodes = written(nodes, "nodes")
    members = written(_represented(members), "represented")
    compared = _compared(members.where("member <> hub").select("member", "hub").distinct(), nodes, rows, "compared")
    components = _components(compared, nodes)
    torn = written(_torn_members(members, compared, components, nodes), "torn")
    pairs = written(_open_pairs(torn, groups), "open")
    rest = _compared(pairs, nodes, rows, "rest")
    if not rest.where("linked").isEmpty():
        components = _components(compared.unionByName(rest), nodes)

    leads = components.join(nodes, "set").groupBy("comp").agg(F.min(F.struct("key", "tie")).alias("lead"))
    names = written(look_up(components, leads, ["comp"]).select("set", "lead"), "names")
    # Equal sets without a similar one are groups too.
    same = documents.where("size > 0").groupBy("set").agg(F.min(F.struct("key", "tie")).alias("own"), F.count("*").alias("n")).where("n > 1")
    names = same.join(names, "set", "full").select("set", F.coalesce("lead", "own").alias("lead"))
    own = F.struct("key", "tie")
    labels = documents.join(names, "set", "left").select("key", "tie", "size", F.coalesce("lead", own).alias("lead"))
    labels = labels.dropDuplicates(["key", "tie"])
    found = rows.join(labels, (F.col("__key") == F.col("key")) & (F.col("__tie") == F.col("tie")))
    lead = F.col("lead.key")
    return found.select(
        *[F.col(c).alias(name) for name, c in original.items()],
        F.col("size").alias("n_shingles"),
        F.when(lead != -(2**63), lead).alias("component_id"),
        ((lead == F.col("__key")) & (F.col("lead.tie") == F.col("__tie"))).alias("kept"),
    )
