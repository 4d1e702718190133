"""Euclidean k-means over many groups at once (Lloyd's algorithm).

Groups (datasets, files) that start from spread centres and are small enough for one
task are fitted there, many side by side.  All others are clustered in the same passes.
Their coordinates are packed once into blocks of neighbouring points.  A round is:

1. the centre table (groups x k rows, model state) is broadcast to the
   executors;
2. each block picks its nearest centres (a tie goes to the lowest centre index);
   neighbouring points are measured only against the few centres that may be
   nearest to one of them; when the centre table is too large to broadcast, the
   centres are packed into one array row per group, joined to the points, and the
   same rule runs as a built-in ``aggregate`` expression;
3. each task sums the members of each centre, so that only sums leave it, and
   ``groupBy(group, centre)`` adds up those of all tasks.

These points are never shuffled by group, so a hot group costs no more than its share
of the scan.  Centres are small model state; each round's table is either
kept on the driver (when small) or checkpointed, so lineage never grows.

Initial centres are the first k distinct positions of each group, ordered by
the smallest id holding each (``first_k``, reproducible) or by a seeded hash
of the position (``random``), or are spread over the group by scalable
k-means++ (``parallel``): a few rounds each draw 2 k positions, likelier the
further they lie from those drawn before, and k of the drawn positions are
then chosen by what lies around them.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointsieve.session import MAX_BROADCAST_ROWS, bounded_broadcast, cut_lineage, stored

# The batch kernel ships to Python workers with its code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROUND_DIGITS = 12
# Points handled per numpy distance matrix, bounding worker memory to
# CHUNK x k x dims doubles.
CHUNK = 8192
# Neighbouring points that share their choice of centres to measure.
LEAF = 64
# Rows that a task works on at once, and those of the largest group fitted in one task.
GATHERED = 1 << 17
# Outweighs the rounding of a squared distance.
ROUNDING = 1e-9
# Rounds of scalable k-means++, and positions drawn in each, as multiples of k.
DRAWS = 4
DRAWN = 2


def _sq_dist(features: Column, center: Column) -> Column:
    diffs = F.zip_with(features, center, lambda a, b: (a - b) * (a - b))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, v: acc + v)


def initial_centers(
    points: DataFrame,
    group: str,
    id_col: str,
    k: int | str,
    init: str = "first_k",
    seed: int = 42,
) -> DataFrame:
    """``(group, center_index, center)``: k distinct positions, all of them if a
    group has fewer.

    ``k`` is a number or the name of a per-group column.
    """
    if init == "parallel":
        return _spread_centers(points, group, k, seed)
    pos = points.groupBy(group, "features").agg(F.min(id_col).alias("first_id"))
    if init == "first_k":
        order = [F.col("first_id")]
    elif init == "random":
        order = [F.xxhash64(F.lit(seed), "features"), F.col("first_id")]
    else:
        raise ValueError(f"unknown init {init!r}")
    if isinstance(k, str):
        pos = pos.join(points.select(group, k).distinct(), group)
    ranked = _first_of_group(pos, group, k, order)
    return ranked.select(group, (F.col("rn") - 1).cast("int").alias("center_index"), F.col("features").alias("center"))


def _first_of_group(pos: DataFrame, group: str, k: int | str, order: list[Column], times: int = 1) -> DataFrame:
    """The first ``times * k`` rows of each group with their number ``rn``.  Only
    so many rows of a group leave each partition."""
    most = k if isinstance(k, int) else pos.agg(F.max(k)).first()[0] or 0
    ranked = pos.withColumn("rn", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    ranked = ranked.where(F.col("rn") <= F.lit(int(most) * times))
    return ranked if isinstance(k, int) else ranked.where(F.col("rn") <= times * F.col(k))


def _draw_bits(seed: int, draw: int) -> Column:
    """53 random bits that depend on seed, round and position alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(draw), "features"), 11)


def _spread_centers(points: DataFrame, group: str, k: int | str, seed: int) -> DataFrame:
    """Initial centres by scalable k-means++.

    A round draws without repetition: the position with the least value of an
    exponential variable whose rate is its cost comes first.  The variable depends
    on seed, round and position alone, so a rerun draws the same.
    """
    per_group = [k] if isinstance(k, str) else []
    pos = cut_lineage(points.groupBy(group, *per_group, "features").agg(F.count("*").alias("w")))

    def order(draw: int, rate: Column) -> list[Column]:
        return [-F.log((_draw_bits(seed, draw) + 0.5) / F.lit(float(1 << 53))) / rate, F.col("features")]

    def drawn(rows: DataFrame, draw: int) -> DataFrame:
        number = (F.col("rn") + F.lit(draw << 20)).cast("int")
        return rows.select(group, number.alias("center_index"), F.col("features").alias("center"))

    first = _first_of_group(pos, group, 1, order(0, F.col("w")))
    chosen, rows = _materialise(pos.sparkSession, drawn(first, 0))
    for draw in range(1, DRAWS + 1):
        apart = assign_nearest(pos, chosen, group, rows).where(F.col("sq_distance") > 0).drop("center_index")
        far = _first_of_group(apart, group, k, order(draw, F.col("w") * F.col("sq_distance")), DRAWN)
        chosen, rows = _materialise(pos.sparkSession, chosen.unionByName(drawn(far, draw)))
    around = assign_nearest(pos, chosen, group, rows).groupBy(group, "center_index", *per_group).agg(F.sum("w").alias("w"))
    around = chosen.join(around, [group, "center_index"])
    count = k if isinstance(k, str) else None

    def choose(candidates):
        candidates = candidates.sort_values("center_index", ignore_index=True)
        wanted = int(candidates[count].iloc[0]) if count else k
        at = _seeded_choice(np.stack(candidates["center"]), candidates["w"].to_numpy(np.float64), wanted, seed)
        picked = candidates.loc[at, [group, "center_index", "center"]]
        return picked.assign(center_index=np.arange(len(at), dtype=np.int32))

    # A group has at most 1 + DRAWS * DRAWN * k rows here.
    return around.groupBy(group).applyInPandas(choose, chosen.schema)


def _spread_in_task(points: np.ndarray, bits: np.ndarray, k: int, seed: int) -> np.ndarray:
    """:func:`_spread_centers` for one group in memory; ``bits`` has a row for each
    draw."""
    pos, first, w = np.unique(points, axis=0, return_index=True, return_counts=True)
    leaves = _leaf_order(pos)
    pos, w, chance = pos[leaves], w[leaves], -np.log((bits[:, first[leaves]] + 0.5) / float(1 << 53))
    chosen = np.lexsort((*pos.T[::-1], chance[0] / w))[:1]
    for draw in range(1, DRAWS + 1):
        apart = _nearest(pos, pos[chosen])[1]
        far = np.flatnonzero(apart > 0)
        ranks = np.lexsort((*pos[far].T[::-1], chance[draw, far] / (w[far] * apart[far])))
        chosen = np.concatenate([chosen, far[ranks[: DRAWN * k]]])
    around = np.bincount(_nearest(pos, pos[chosen])[0], w, len(chosen))
    return pos[chosen[_seeded_choice(pos[chosen], around, k, seed)]]


def _seeded_choice(positions: np.ndarray, weights: np.ndarray, k: int, seed: int) -> list[int]:
    """Weighted k-means++ over a few positions: each next one is the best of
    several drawn in proportion to their cost."""
    chance = np.random.default_rng(seed)
    trials = 2 + int(np.log(max(k, 1)))
    chosen = [int(chance.choice(len(weights), p=weights / weights.sum()))] if k > 0 else []
    near = ((positions - positions[chosen[0]]) ** 2).sum(1) if chosen else weights
    while len(chosen) < k:
        cost = weights * near
        if not cost.any():
            break
        tried = chance.choice(len(cost), trials, p=cost / cost.sum())
        left = np.minimum(near, ((positions[None] - positions[tried, None]) ** 2).sum(2))
        best = int(np.argmin(left @ weights))
        chosen.append(int(tried[best]))
        near = left[best]
    return chosen


def _packed(centers: DataFrame, group: str) -> DataFrame:
    return centers.groupBy(group).agg(
        F.array_sort(F.collect_list(F.struct("center_index", "center"))).alias("centers")
    )


def _centre_table(rows, group: str) -> dict:
    """group -> (indices ascending, centre matrix) from collected centre rows."""
    by_group: dict = {}
    for r in rows:
        by_group.setdefault(r[group], []).append((r["center_index"], list(r["center"])))
    table = {}
    for g, items in by_group.items():
        items.sort(key=lambda t: t[0])
        table[g] = (
            np.array([i for i, _ in items], dtype=np.int32),
            np.array([c for _, c in items], dtype=np.float64),
        )
    return table


def _leaf_order(points: np.ndarray) -> np.ndarray:
    """An order in which each ``LEAF`` successive points lie close together: strips
    along the first axis, each sorted by the second."""
    order = np.argsort(points[:, 0], kind="stable")
    if points.shape[1] == 1:
        return order
    strip = max(1, int(np.sqrt(len(points) / LEAF))) * LEAF
    return order[np.lexsort((points[order, 1], np.arange(len(points)) // strip))]


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and squared distance of the nearest centre of each point, the first of
    equally near ones.

    ``points`` are in leaf order.  A centre is measured only against the leaves of
    which no other centre is surely nearer to every point.
    """
    place, distance = np.zeros(len(points), np.int64), np.zeros(len(points))
    for begin in range(0, len(points), CHUNK):
        part = points[begin : begin + CHUNK]
        # The last leaf is filled up with its last point.
        filled = np.minimum(np.arange(-(-len(part) // LEAF) * LEAF), len(part) - 1)
        axes = [part[filled, j].reshape(-1, LEAF) for j in range(centres.shape[1])]
        near, far = np.zeros((2, len(filled) // LEAF, len(centres)))
        for j, axis in enumerate(axes):
            below, above = centres[:, j] - axis.min(1, keepdims=True), axis.max(1, keepdims=True) - centres[:, j]
            near += np.maximum(-np.minimum(below, above), 0) ** 2
            far += np.maximum(below, above) ** 2
        able = ~(near > far.min(1, keepdims=True) * (1 + ROUNDING))
        leaf, centre = np.nonzero(able)
        first = np.searchsorted(leaf, np.arange(len(near)))
        # Squared differences summed axis by axis, in axis order.
        squares = np.zeros((len(leaf), LEAF))
        for j, axis in enumerate(axes):
            diff = axis[leaf] - centres[centre, j, None]
            diff *= diff
            squares += diff
        least = np.minimum.reduceat(squares, first)
        lowest = np.where(squares > least[leaf], len(centres), centre[:, None])
        place[begin : begin + CHUNK] = np.minimum.reduceat(lowest, first).ravel()[: len(part)]
        distance[begin : begin + CHUNK] = least.ravel()[: len(part)]
    return place, distance


def _gathered(batches):
    """Joins Arrow batches to tables of about ``GATHERED`` rows."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= GATHERED:
            yield pa.Table.from_batches(held).combine_chunks()
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def _by_group(rows: pa.Table, group: str, dims: int):
    """Each group of a table with the numbers of its rows, in leaf order, and their
    coordinates."""
    coords = np.stack([rows[f"__f{i}"].to_numpy() for i in range(dims)], 1).astype(np.float64)
    named = rows[group].combine_chunks().dictionary_encode()
    codes = named.indices.fill_null(-1).to_numpy(zero_copy_only=False)
    order = np.argsort(codes, kind="stable")
    ends = np.searchsorted(codes[order], np.arange(len(named.dictionary) + 1))
    for g, begin, end in zip(named.dictionary.to_pylist(), ends, ends[1:]):
        own = order[begin:end]
        own = own[_leaf_order(coords[own])]
        yield g, own, coords[own]


def _nearest_batches(batches, table, group: str, dims: int):
    """Nearest centre of every row of every Arrow batch, group by group."""
    for rows in _gathered(batches):
        best = np.full(len(rows), -1, dtype=np.int32)
        dist = np.full(len(rows), np.nan)
        for g, own, coords in _by_group(rows, group, dims) if dims else ():
            if g in table:
                ids, centres = table[g]
                place, dist[own] = _nearest(coords[:, : centres.shape[1]], centres)
                best[own] = ids[place]
        out = rows.drop_columns([f"__f{i}" for i in range(dims)])
        out = out.append_column("center_index", pa.array(best)).append_column("sq_distance", pa.array(dist))
        yield from out.to_batches()


def _blocks(batches, group: str, dims: int):
    """Packs the coordinates of each group into rows of up to ``GATHERED`` points."""
    for rows in _gathered(batches):
        found = [(g, coords.tobytes()) for g, _, coords in _by_group(rows, group, dims)]
        groups = pa.array([g for g, _ in found], rows.schema.field(group).type)
        yield pa.RecordBatch.from_arrays([groups, pa.array([c for _, c in found], pa.binary())], [group, "block"])


def _member_totals(points: np.ndarray, place: np.ndarray, count: int) -> np.ndarray:
    """Number of members of each centre and the sums of their coordinates."""
    return np.stack([np.bincount(place, minlength=count), *[np.bincount(place, axis, count) for axis in points.T]])


def _summed_blocks(batches, table, group: str, dims: int):
    """Number and coordinate sums of each centre's members over all blocks of a
    task."""
    totals: dict = {}
    kind = None
    for batch in batches:
        kind = batch.schema.field(group).type
        for g, block in zip(batch[group].to_pylist(), batch["block"]):
            if g in table:
                centres = table[g][1]
                points = np.frombuffer(block.as_buffer()).reshape(-1, dims)[:, : centres.shape[1]]
                totals[g] = totals.get(g, 0) + _member_totals(points, _nearest(points, centres)[0], len(centres))
    if not totals:
        return
    used = {g: np.flatnonzero(sums[0]) for g, sums in totals.items()}
    wide = [np.pad(sums[:, used[g]], ((0, 1 + dims - len(sums)), (0, 0)), constant_values=np.nan) for g, sums in totals.items()]
    values = np.concatenate(wide, 1)
    sizes = [len(own) for own in used.values()]
    named = pa.array(list(totals), kind).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
    columns = {
        group: named,
        "center_index": np.concatenate([table[g][0][own] for g, own in used.items()]),
        "n": values[0].astype(np.int64),
        **{f"s{i}": values[1 + i] for i in range(dims)},
        "dim": np.repeat([len(sums) - 1 for sums in totals.values()], sizes).astype(np.int32),
    }
    yield pa.RecordBatch.from_pydict(columns)


def _with_coordinates(points: DataFrame, dims: int) -> DataFrame:
    """Coordinates travel to the kernel as plain double columns."""
    return points.withColumns({f"__f{i}": F.try_element_at("features", F.lit(i + 1)) for i in range(dims)})


def assign_nearest(points: DataFrame, centers: DataFrame, group: str, rows: list | None = None) -> DataFrame:
    """Adds ``center_index`` and ``sq_distance`` of each point's nearest centre.

    ``rows`` are the centre table's rows when already collected.  A point of
    a group without centres is dropped.
    """
    if rows is None:
        limited = centers.limit(MAX_BROADCAST_ROWS + 1).collect()
        rows = limited if len(limited) <= MAX_BROADCAST_ROWS else None
    if rows is None:
        return _assign_by_join(points, centers, group)
    spark = points.sparkSession
    table = spark.sparkContext.broadcast(_centre_table(rows, group))
    dims = max((len(r["center"]) for r in rows), default=0)
    flat = _with_coordinates(points, dims)
    schema = T.StructType(
        points.schema.fields
        + [T.StructField("center_index", T.IntegerType()), T.StructField("sq_distance", T.DoubleType())]
    )

    def kernel(batches):
        yield from _nearest_batches(batches, table.value, group, dims)

    out = flat.mapInArrow(kernel, schema)
    return out.where(F.col("center_index") >= 0)


def _assign_by_join(points: DataFrame, centers: DataFrame, group: str) -> DataFrame:
    """Nearest centre with built-in expressions, for centre tables too large
    to broadcast: one packed row per group, joined on the group key."""
    joined = points.join(_packed(centers, group), group)
    start = F.struct(F.lit(float("inf")).alias("d"), F.lit(-1).alias("i"))

    def closer(acc, c):
        d = _sq_dist(F.col("features"), c["center"])
        return F.when(d < acc["d"], F.struct(d.alias("d"), c["center_index"].alias("i"))).otherwise(acc)

    return joined.withColumn("__best", F.aggregate("centers", start, closer)).select(
        *points.columns,
        F.col("__best.i").alias("center_index"),
        F.col("__best.d").alias("sq_distance"),
    )


def _member_sums(points: DataFrame, blocks: DataFrame | None, centers: DataFrame, group: str, dims: int, rows: list | None) -> DataFrame:
    """``(group, center_index, n, s0, s1, ..., dim)``: members of each centre and
    the sums of their coordinates.  ``blocks`` hold the points when ``rows`` do the
    centres."""
    names = ["n", *[f"s{i}" for i in range(dims)]]
    if rows is None:
        columns = [F.try_element_at("features", F.lit(i + 1)).alias(f"s{i}") for i in range(dims)]
        assigned = assign_nearest(points, centers, group)
        partial = assigned.select(group, "center_index", F.lit(1).alias("n"), *columns, F.size("features").alias("dim"))
    else:
        table = points.sparkSession.sparkContext.broadcast(_centre_table(rows, group))
        kinds = [("center_index", T.IntegerType()), ("n", T.LongType()), *[(f"s{i}", T.DoubleType()) for i in range(dims)]]
        schema = T.StructType([points.schema[group], *[T.StructField(*k) for k in kinds], T.StructField("dim", T.IntegerType())])

        def kernel(batches):
            yield from _summed_blocks(batches, table.value, group, dims)

        partial = blocks.mapInArrow(kernel, schema)
    return partial.groupBy(group, "center_index").agg(*[F.sum(n).alias(n) for n in names], F.max("dim").alias("dim"))


def lloyd(
    points: DataFrame,
    group: str,
    id_col: str,
    k: int | str,
    rounds: int = 20,
    init: str = "first_k",
    seed: int = 42,
    round_digits: int | None = ROUND_DIGITS,
    start: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Runs ``rounds`` assignment-and-mean rounds.

    ``points`` has ``group``, ``id_col`` and ``features`` (array<double>).
    Returns ``(centers, assigned)``: the final ``(group, center_index,
    center, n)`` and the points with the index of their nearest final centre.
    A centre without members stays where it is.  ``start`` gives initial centres
    ``(group, center_index, center)`` instead of ``k`` and ``init``.  ``points`` are
    read several times and should be materialised.
    """
    if start is not None or init != "parallel":
        return _lloyd_in_rounds(points, group, id_col, k, rounds, init, seed, round_digits, start)
    large = points.groupBy(group).count().where(F.col("count") > GATHERED).select(group)
    large = bounded_broadcast(large)
    fits = [_lloyd_in_tasks(points.join(large, group, "left_anti"), group, k, rounds, seed, round_digits)]
    if not large.isEmpty():
        fits.append(_lloyd_in_rounds(points.join(large, group), group, id_col, k, rounds, init, seed, round_digits, None))
    centers, assigned = (reduce(DataFrame.unionByName, tables) for tables in zip(*fits))
    return centers, assigned


def _lloyd_in_tasks(
    points: DataFrame, group: str, k: int | str, rounds: int, seed: int, round_digits: int | None
) -> tuple[DataFrame, DataFrame]:
    """:func:`lloyd` from spread centres for groups of up to ``GATHERED`` points: each
    is fitted in one task, so their number doesn't matter."""
    dims = points.agg(F.max(F.size("features"))).first()[0] or 0
    draws = {f"__d{i}": _draw_bits(seed, i) for i in range(DRAWS + 1)}
    extra = [T.StructField("center_index", T.IntegerType()), T.StructField("sq_distance", T.DoubleType())]
    extra += [T.StructField("center", T.ArrayType(T.DoubleType())), T.StructField("n", T.LongType())]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in points.schema] + extra)
    columns, names, drawn = points.columns, schema.names, list(draws)

    def fit(rows: pa.Table) -> pa.Table:
        own = rows.select(columns)
        coords = np.stack([rows[f"__f{i}"].to_numpy() for i in range(dims)], 1).astype(np.float64)
        coords = coords[:, : len(rows["features"][0])]
        bits = np.stack([rows[name].to_numpy() for name in drawn])
        wanted = rows[k][0].as_py() if isinstance(k, str) else k
        centres = _spread_in_task(coords, bits, wanted, seed)
        order = _leaf_order(coords)
        sorted_ = coords[order]
        for _ in range(rounds):
            totals = _member_totals(sorted_, _nearest(sorted_, centres)[0], len(centres))
            moved = np.where(totals[0] > 0, totals[1:] / np.maximum(totals[0], 1), centres.T).T
            moved = moved if round_digits is None else np.where(totals[0][:, None] > 0, np.round(moved, round_digits), centres)
            settled = (moved == centres).all()
            centres = moved
            if settled:
                break
        place, distance = np.zeros(len(coords), np.int32), np.zeros(len(coords))
        place[order], distance[order] = _nearest(sorted_, centres)
        own = own.append_column("center_index", pa.array(place)).append_column("sq_distance", pa.array(distance))
        # The centres follow the points as rows of their own.
        model = {
            group: rows[group].combine_chunks().take(pa.array(np.zeros(len(centres), np.int64))),
            "center_index": pa.array(np.arange(len(centres), dtype=np.int32)),
            "center": pa.array(centres.tolist(), pa.list_(pa.float64())),
            "n": pa.array(np.bincount(place, minlength=len(centres))),
        }
        return pa.concat_tables([own, pa.table(model)], promote_options="default").select(names)

    fitted = _with_coordinates(points, dims).withColumns(draws).groupBy(group).applyInArrow(fit, schema)
    fitted = stored(fitted, "fitted")
    centers = fitted.where("center is not null").select(group, "center_index", "center", "n")
    return centers, fitted.where("center is null").drop("center", "n")


def _lloyd_in_rounds(
    points: DataFrame,
    group: str,
    id_col: str,
    k: int | str,
    rounds: int,
    init: str,
    seed: int,
    round_digits: int | None,
    start: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    """:func:`lloyd` with all groups in the same passes, each spread over many tasks."""
    spark = points.sparkSession
    per_group = [k] if isinstance(k, str) else []
    feats = points.select(group, id_col, "features", *per_group)
    dims = feats.agg(F.max(F.size("features"))).collect()[0][0] or 0
    centers, rows = _materialise(spark, initial_centers(feats, group, id_col, k, init, seed) if start is None else start)
    blocks = None
    if rows and dims:
        # Rounds are CPU-bound: spread the points over at least every core.
        cores = spark.sparkContext.defaultParallelism
        flat = _with_coordinates(feats.select(group, "features"), dims).drop("features")
        flat = flat.repartition(cores) if flat.rdd.getNumPartitions() < cores else flat
        schema = T.StructType([points.schema[group], T.StructField("block", T.BinaryType())])
        blocks = cut_lineage(flat.mapInArrow(lambda batches: _blocks(batches, group, dims), schema))
    elif rows is None:
        feats = cut_lineage(feats)
    else:
        rounds = 0
    for _ in range(rounds):
        sums = _member_sums(feats, blocks, centers, group, dims, rows)
        mean = F.slice(F.array(*[F.col(f"s{i}") / F.col("n") for i in range(dims)]), 1, F.col("dim"))
        if round_digits is not None:
            mean = F.transform(mean, lambda v: F.round(v, round_digits))
        moved = sums.select(group, "center_index", mean.alias("moved"))
        if rows is not None:
            # Small model: update the collected centre rows in place; a
            # centre without members keeps its position.
            update = {(r[group], r["center_index"]): r["moved"] for r in moved.collect()}
            new_rows = [
                T.Row(**{group: r[group], "center_index": r["center_index"],
                         "center": update.get((r[group], r["center_index"]), r["center"])})
                for r in rows
            ]
            # A round that moves no centre is a fixed point: every later
            # round would repeat it exactly.
            settled = all(list(a["center"]) == list(b["center"]) for a, b in zip(rows, new_rows))
            rows = new_rows
            if settled:
                break
            continue
        centers = centers.join(moved, [group, "center_index"], "left").select(
            group, "center_index", F.coalesce("moved", "center").alias("center")
        )
        centers, rows = _materialise(spark, centers)
    if rows is not None:
        centers = spark.createDataFrame(rows, centers.schema)
    assigned = assign_nearest(points, centers, group, rows)
    counts = assigned.groupBy(group, "center_index").agg(F.count(F.lit(1)).alias("n"))
    final = centers.join(counts, [group, "center_index"], "left").select(
        group, "center_index", "center", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )
    return final, assigned


def _materialise(spark, centers: DataFrame) -> tuple[DataFrame, list | None]:
    """Cuts the lineage of a round's centre table.

    A small table (groups x k within the broadcast bound) is rebuilt from its
    rows as a local relation and its rows are returned for broadcasting; a
    larger one is checkpointed and stays distributed.
    """
    limited = centers.limit(MAX_BROADCAST_ROWS + 1).collect()
    if len(limited) <= MAX_BROADCAST_ROWS:
        return spark.createDataFrame(limited, centers.schema), limited
    return cut_lineage(centers), None
