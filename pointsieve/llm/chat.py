"""Training texts from conversations, one for every speaker's point of view.

A dialogue with several speakers teaches the model each of their parts: it is
rendered once for every speaker, who becomes the assistant, while the others
appear as users with their names.  Only the assistant's words are trained on.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# A rendering is cut between turns beyond these sizes.
PART_TURNS = 1000
PART_CHARACTERS = 1 << 20


def render_perspectives(conversations: DataFrame, system: str = "system") -> DataFrame:
    """Renders each conversation (``conv_id``, ``turn``, ``role``, ``text``) for each speaker.

    Returns ``conv_id``, ``speaker``, ``part``, ``first_turn``, ``n_turns``, ``rendered`` and
    ``trained``: spans (start, end) of the speaker's own words in ``rendered``, in
    code points.  The system's turns are context and no perspective.  A null
    role speaks as "unknown", a null text is empty, a null turn comes first, and
    repeated rows stay.  Turn markers inside a text lose their bar.  Very long
    conversations give several parts.  A conversation of system turns only has
    no speaker and so no rendering.
    """
    rows = conversations.select(
        "conv_id",
        F.coalesce("turn", F.lit(0)).cast("long").alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("name"),
        F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>").alias("content"),
    ).withColumn("chunk", F.floor(F.col("turn") / PART_TURNS))
    speakers = rows.where(F.col("name") != system).select(F.col("conv_id").alias("conv"), F.col("name").alias("speaker")).distinct()
    seen = rows.join(speakers, F.col("conv_id").eqNullSafe(F.col("conv"))).drop("conv")
    role = F.when(F.col("name") == F.col("speaker"), "assistant").when(F.col("name") == system, system)
    seen = seen.select("conv_id", "speaker", "chunk", "turn", role.alias("role"), "name", "content")
    keys = ["conv_id", "speaker", "chunk"]
    ordered = seen.repartition(*keys).sortWithinPartitions(*keys, "turn", "name", "content")

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "speaker", "part", "first_turn", "n_turns", "rendered", "trained"]
        schema = pa.schema(
            [("conv_id", pa.int64()), ("speaker", pa.string()), ("part", pa.int64()), ("first_turn", pa.int64()), ("n_turns", pa.int64()),
             ("rendered", pa.string()), ("trained", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]
        )
        key, part, turns, size, pieces, spans = None, 0, [], 0, [], []

        def finished() -> tuple:
            return key[0], key[1], key[2] * PART_TURNS + part, turns[0], len(turns), "".join(pieces), spans

        for batch in batches:
            done = []
            for conv, speaker, chunk, turn, role, name, content in zip(*(c.to_pylist() for c in batch.columns)):
                if key != (conv, speaker, chunk) or size >= PART_CHARACTERS:
                    if key:
                        done.append(finished())
                    part = part + 1 if key == (conv, speaker, chunk) else 0
                    key, turns, size, pieces, spans = (conv, speaker, chunk), [], 0, [], []
                head = f"{OPEN}{role}\n" if role else f"{OPEN}user name={name}\n"
                if role == "assistant":
                    spans.append({"start": size + len(head), "end": size + len(head) + len(content)})
                pieces.append(f"{head}{content}{CLOSE}\n")
                size += len(pieces[-1])
                turns.append(turn)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*done)) or [[]] * 7, schema)], names)
        if key:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(finished(), schema)], names)

    found = "conv_id long, speaker string, part long, first_turn long, n_turns long, rendered string, trained array<struct<start:bigint,end:bigint>>"
    return ordered.mapInArrow(render, found)
