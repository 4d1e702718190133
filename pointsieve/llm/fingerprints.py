"""Document fingerprints that compare texts of very different length.

A fingerprint keeps every hash of a document's five-word shingles that lies
below a fixed fraction of the hash range.  Longer texts keep more hashes, so
fingerprints of parts merge by union, and shares of common hashes estimate both
likeness and containment.  All of it is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointsieve.llm.expressions import let

WORDS = 5
KEPT_FRACTION = 1 / 4
DRAWN = 50  # documents drawn for each range of keys


def sketch(text: Column, fraction: float = KEPT_FRACTION, words: int = WORDS) -> Column:
    """Sorted distinct shingle hashes below ``fraction`` of the hash range.

    A text with fewer words counts as one shingle.  Where no hash lies below
    the limit the smallest stands in, so only texts without words (null and
    empty ones among them) have an empty sketch.
    """
    limit = int(-(2**63) + fraction * 2**64)
    none = F.array().cast("array<bigint>")

    def hashes(parts: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(parts) - (words - 1), F.lit(1)))
        return F.when(F.size(parts) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(parts, i, words)))).otherwise(none)

    def low(every: Column) -> Column:
        below = F.filter(every, lambda h: h < limit)
        some = let(below, lambda b: F.when(F.size(b) > 0, F.array_sort(F.array_distinct(b))).otherwise(F.array(F.array_min(every))))
        return F.when(F.size(every) > 0, some).otherwise(none)

    parts = F.filter(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), lambda w: w != "")
    return let(let(parts, hashes), low)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard likeness of two sketches; two empty ones are alike."""
    common = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b) - common
    return F.when(total == 0, 1.0).otherwise(common / total)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second holds."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def fingerprint_text(hashes: Column) -> Column:
    return F.lower(F.array_join(F.transform(hashes, F.hex), ","))


def with_next(docs: DataFrame, columns: list[str], key: str = "doc_id", derived: dict[str, Column] | None = None) -> DataFrame:
    """Adds ``next_<column>``: values of the document with the next ``key``.

    ``derived`` columns are added with their next values too.  They are computed
    after documents have moved, so that only what they derive from is shuffled.

    The last document is followed by the first; null keys come first and equal
    keys are ordered by a hash of their values.  Documents are split into
    ranges of keys and hashes, each with a copy of the first document of the
    next range, so no task needs more than its own range.  Ranges begin at
    documents drawn at random, so the first of each is known exactly.
    """
    rows = docs.withColumns({"__key": F.coalesce(F.col(key), F.lit(-(2**63))), "__order": F.xxhash64(*columns)})
    place = F.struct("__key", "__order")
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = rows.agg(F.count("*").alias("n"), F.min(place).alias("first")).first()
    first = tuple(size["first"] or (0, 0))
    # Some tens of pairs of numbers for each range, whatever the size of the table.
    drawn = rows.select("__key", "__order").sample(min(1.0, DRAWN * ranges / max(1, size["n"])), 5).collect()
    drawn = sorted(tuple(r) for r in drawn)
    cuts = sorted({drawn[i * len(drawn) // ranges] for i in range(1, ranges)} - {first}) if drawn else []
    keys, orders = (F.lit([c[i] for c in cuts]).cast("array<bigint>") for i in (0, 1))
    bounds = F.arrays_zip(keys.alias("__key"), orders.alias("__order"))
    own = F.size(F.filter(bounds, lambda b: b <= place))
    begins = (F.col("__key") == first[0]) & (F.col("__order") == first[1])
    follows = F.when(begins, len(cuts)).when(F.array_contains(bounds, place), own - 1)
    copies = F.when(follows.isNull(), F.array(F.struct(own.alias("range"), F.lit(False).alias("copy")))).otherwise(
        F.array(F.struct(own.alias("range"), F.lit(False).alias("copy")), F.struct(follows.alias("range"), F.lit(True).alias("copy")))
    )
    spread = rows.withColumn("__place", F.explode(copies))
    spread = spread.withColumn("__range", F.col("__place.range")).repartition("__range").withColumns(derived or {})
    window = Window.partitionBy("__range").orderBy("__place.copy", "__key", "__order")
    for c in [*columns, *(derived or {})]:
        spread = spread.withColumn(f"next_{c}", F.lead(c).over(window))
    return spread.where("not __place.copy").drop("__key", "__place", "__range", "__order")


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints each document, and an edited text of it whose second half
    gives way to the beginning of the next document, and compares them.

    Takes ``doc_id`` and ``text`` (null counts as empty); returns ``doc_id``,
    ``n_chars``, ``edited``, the sketches ``own``, ``changed`` and
    ``next_own``.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(rows, ["text"], derived={"own": sketch(F.col("text"))})
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "own", "next_own")
    return rows.withColumn("changed", sketch(F.col("edited")))
