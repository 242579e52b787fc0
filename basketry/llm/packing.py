"""Pack document pieces into training sequences using bulk-synchronous best-fit bin packing.

Each superstep range-sorts the pending pieces and open gaps together by descending size. In that
order, a gap pushes slots onto a stack and a piece pops the top slot, which belongs to the smallest
free gap that fits it. The stack is never materialized. Instead, a prefix sum gives the stack height
of every push and pop, and adjacent events at the same height are matched, so pieces competing for
a gap are resolved by rank. The gaps are then updated, and this repeats until all pieces are placed.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    crc32,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from basketry.llm.tokenizing import token_pieces
from basketry.scaling.checkpoints import materialize, stage


def pack_documents(
    documents: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048
) -> DataFrame:
    """Return ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for every piece.

    This is the packing plan for ``build_packed_sequences``, with a checksum instead of token IDs.
    Only documents longer than ``capacity`` tokens are split. Null or empty text yields only the end
    token, rows with the same ID are treated as one document, and empty input returns no rows.
    """
    pieces = token_pieces(documents, tokenizer_file, capacity)
    return pack_best_fit(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def build_packed_sequences(pieces: DataFrame, plan: DataFrame) -> DataFrame:
    """Assemble ``token_pieces`` into ``(sequence_id, doc_ids, lengths, ids)`` using ``plan``."""
    placements = plan.select("doc_id", "piece", "sequence_id", "offset")
    sorted_parts = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    by_sequence = pieces.join(placements, ["doc_id", "piece"]).groupBy("sequence_id")
    return by_sequence.agg(sorted_parts.alias("parts")).select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences are filled contiguously from offset 0. Ties in length are broken by a hash of the
    columns, so the packing does not depend on input partitioning. All columns are shuffled in
    every superstep, so join large columns afterwards.
    """
    pieces = pieces.drop("sequence_id", "offset")
    size = col("size")
    piece = col("piece")
    sequence_id = col("sequence_id")
    # A row with a null sequence_id is a pending piece. Otherwise it is that sequence's trailing gap.
    state = stage(
        pieces.select(
            zeroifnull("length").cast("long").alias("size"),
            lit(None).cast("long").alias("sequence_id"),
            struct("*").alias("piece"),
        )
    )
    placements = [state.limit(0).select("piece", "sequence_id", size.alias("offset"))]
    n_sequences = 0
    while True:
        ranked, runs = _range_sort_with_runs(state)
        sweep = _SweepState(runs, capacity)
        if sweep.n_waiting == 0:
            break
        matched = _match_pieces_to_slots(ranked, sweep, n_sequences)
        n_sequences += sweep.n_new
        result = stage(_assign_offsets(matched, capacity))
        assigned = result.where(piece.isNotNull() & sequence_id.isNotNull())
        placements.append(assigned.select("piece", "sequence_id", "offset"))
        if sweep.places_all:
            break
        pending = result.where(sequence_id.isNull()).select(
            "size", "sequence_id", "piece"
        )
        gaps = result.where(col("gap") >= sweep.shortest)
        gaps = gaps.select(col("gap").alias("size"), "sequence_id")
        state = pending.unionByName(gaps, allowMissingColumns=True)
    return reduce(DataFrame.union, placements).select(
        "piece.*", "sequence_id", "offset"
    )


def _range_sort_with_runs(state: DataFrame) -> tuple[DataFrame, pa.Table]:
    """Sort pieces and gaps, and collect the runs of equal size and kind within each partition.

    There are at most ``2 * capacity`` runs plus one per partition, regardless of input size.
    """
    is_piece = col("sequence_id").isNull()
    ranked = materialize(
        state.orderBy(
            desc("size"), is_piece, "sequence_id", xxhash64("piece")
        ).withColumns(
            {
                "is_piece": is_piece,
                "slice": spark_partition_id(),
                "serial": monotonically_increasing_id(),
            }
        )
    )
    runs = ranked.groupBy("slice", "size", "is_piece").agg(
        F.min("serial").alias("first_serial"), count("*").alias("n_rows")
    )
    return ranked, runs.toArrow().sort_by("first_serial")


class _SweepState:
    """Global state shared by a superstep's tasks: the stack height at the start of each run.

    A gap provides ``max(1, size // longest)`` slots, where ``longest`` is the maximum pending piece
    length. Pieces assigned to these slots always fit together, so short pieces do not each need a
    superstep. New sequences are opened only for pieces longer than half of ``longest``; shorter
    pieces wait for the remaining gaps.
    """

    def __init__(self, runs: pa.Table, capacity: int) -> None:
        size, n_rows, is_piece = (
            runs[name].to_numpy() for name in ("size", "n_rows", "is_piece")
        )
        if ((size < 1) | (size > capacity)).any():
            raise ValueError(f"every length must be from 1 to {capacity}")
        self.capacity = capacity
        self.n_waiting = int(n_rows[is_piece].sum())
        self.longest = int(size[is_piece].max(initial=1))
        self.shortest = int(size[is_piece].min(initial=capacity))
        n_long = n_rows * (is_piece & (2 * size > self.longest))
        self.n_new = _min_additional_sequences(
            size, n_long, n_rows * ~is_piece, capacity
        )
        self.n_new_slots = self.n_new * (capacity // self.longest)
        step = np.where(is_piece, -1, np.maximum(1, size // self.longest))
        end_heights = self.n_new_slots + np.cumsum(step * n_rows)
        self.places_all = bool((end_heights >= 0).all())
        start_heights = pa.array(end_heights - step * n_rows)
        self.runs = runs.append_column("step", pa.array(step)).append_column(
            "before", start_heights
        )


def _min_additional_sequences(
    size: np.ndarray, n_pieces: np.ndarray, n_gaps: np.ndarray, capacity: int
) -> int:
    """Return a lower bound on the new sequences needed, given runs sorted by descending size.

    For each length, the pieces at least that long need both enough total token capacity and one
    slot of that length each. Opening no more than this bound never wastes a sequence.
    """
    lower_bound = 0
    cumulative_pieces = np.cumsum(n_pieces)
    excess_tokens = np.cumsum((n_pieces - n_gaps) * size)
    is_last_of_size = np.append(size[1:] != size[:-1], True)
    for run in np.flatnonzero((n_pieces > 0) & is_last_of_size[: len(size)]):
        excess_pieces = cumulative_pieces[run] - n_gaps[:run] @ (
            size[:run] // size[run]
        )
        slot_bound = -(-excess_pieces // (capacity // size[run]))
        lower_bound = max(lower_bound, slot_bound, -(-excess_tokens[run] // capacity))
    return int(lower_bound)


def _match_pieces_to_slots(
    ranked: DataFrame, sweep: _SweepState, first_new_id: int
) -> DataFrame:
    """Return every slot with its matched piece, if any, along with the unmatched pieces.

    The stack crosses each height at most twice per distinct size, so window partitions stay small.
    """
    spark = ranked.sparkSession
    runs = broadcast(spark.createDataFrame(sweep.runs))
    joined = ranked.join(runs, ["slice", "size", "is_piece"])
    start_height = col("before") + (col("serial") - col("first_serial")) * col("step")
    heights = when(col("is_piece"), array(start_height)).otherwise(
        sequence(start_height + 1, start_height + col("step"))
    )
    slots_per_sequence = sweep.capacity // sweep.longest
    new_slots = spark.range(sweep.n_new_slots).select(
        lit(sweep.capacity).cast("long").alias("size"),
        (expr(f"id div {slots_per_sequence}") + first_new_id).alias("sequence_id"),
        (col("id") + 1).alias("height"),
    )
    events = joined.select(
        "size", "sequence_id", "piece", explode(heights).alias("height")
    )
    events = events.unionByName(new_slots, allowMissingColumns=True)
    is_piece = col("sequence_id").isNull()
    height_window = Window.partitionBy("height").orderBy(desc("size"), is_piece)
    next_piece = lead("piece").over(height_window)
    return events.select(
        "size",
        "sequence_id",
        "height",
        when(is_piece, col("piece")).otherwise(next_piece).alias("piece"),
        lead("size", default=0).over(height_window).alias("taken"),
        (is_piece & lag("sequence_id").over(height_window).isNotNull()).alias(
            "has_slot"
        ),
    ).where(~col("has_slot"))


def _assign_offsets(matched: DataFrame, capacity: int) -> DataFrame:
    """Set each placed piece's ``offset``, and the remaining ``gap`` on one row per sequence."""
    is_slot = col("sequence_id").isNotNull()
    # Unmatched pieces have a null sequence_id. Partition them by their unique heights to avoid skew.
    sequence_window = Window.partitionBy("sequence_id", when(~is_slot, col("height")))
    ordered_window = sequence_window.orderBy(desc("height"))
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size, piece_size = col("size"), col("taken")
    is_top_slot = is_slot & (row_number().over(ordered_window) == 1)
    return matched.select(
        "size",
        "sequence_id",
        "piece",
        (capacity - size + F.sum(piece_size).over(ordered_window) - piece_size).alias(
            "offset"
        ),
        when(is_top_slot, size - F.sum(piece_size).over(full_window)).alias("gap"),
    ).where(col("piece").isNotNull() | col("gap").isNotNull())
