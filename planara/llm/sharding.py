"""Sharding by vector bin packing with the dot-product rule (Panigrahy et al., "Heuristics for vector bin packing").

Each group of identical texts has a demand vector of bytes, tokens and rows. It is assigned to the shard whose residual
capacity has the highest dot product with that vector, among the shards with enough free bytes. Large groups are packed
early, with small ones both interleaved and last, because balancing all three dimensions needs a mix of demand shapes.

The few heavy groups are packed first. The rest are hash-partitioned into lanes of bounded size, which are packed in
parallel, each into its own share of the remaining capacity.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from planara.functions.literals import string
from planara.llm.columns import (
    WORD,
    hash128,
    quote_identifier,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from planara.plans.frames import named
from planara.plans.skew import lookup
from planara.plans.staging import mark_recomputable, store, store_measured
from planara.session import task_rows

_LOAD_AGGREGATES = {"bytes": "sum(size)", "tokens": "sum(n_tokens)", "rows": "count(*)"}
# A group is heavy if it needs more than 1 / _PARTS_PER_SHARD of a shard, which bounds the number of heavy groups.
_PARTS_PER_SHARD = 64
_MIN_BUCKETS = 64


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    text: str = "text",
    tokens: str | None = None,
    groups_per_lane: int = 20_000,
) -> DataFrame:
    """Add ``size``, ``n_tokens``, ``shard`` and ``slot``, balancing bytes, tokens and rows across shards.

    ``size`` is the UTF-8 length of the text plus a newline. Token counts come from the ``tokens`` column if given, and
    default to word counts. Identical texts, including null and empty ones, share a shard, so an oversized group
    produces an oversized shard. Slots are contiguous from 0, in an order that spreads duplicates apart. Duplicate rows
    and rows with null keys also get slots.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    n_tokens = (
        quote_identifier(tokens)
        if tokens
        else f"regexp_count({text_or_empty(text)}, {string(WORD)})"
    )
    rows = stash_columns(
        docs,
        text_key=hash128(text_or_empty(text)),
        lot=f"xxhash64(string({quote_identifier(key)}), {text_or_empty(text)})",
        size=f"octet_length({text_or_empty(text)}) + 1L",
        n_tokens=f"greatest(bigint({n_tokens}), 0)",
    )
    groups, totals = store_measured(
        rows.groupBy("text_key").agg(*named(**_LOAD_AGGREGATES)),
        n_groups="count(*)",
        **{name: f"greatest(sum({name}), 1)" for name in _LOAD_AGGREGATES},
    )
    assigned = lookup(
        mark_recomputable(rows),
        store(_assign_groups_to_shards(groups, totals, n_shards, groups_per_lane)),
        ["text_key"],
    )
    n_buckets = max(_MIN_BUCKETS, totals["rows"] // task_rows(docs.sparkSession))
    return restore_columns(
        _assign_slots(assigned, n_buckets), docs, "size", "n_tokens", "shard", "slot"
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files by name yields rows in slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def pack_vectors(demands: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Assign each demand to a bin in input order. If none fits, fall back to the bin with the most free bytes."""
    residual = capacity.copy()
    bins = np.zeros(len(demands), np.int32)
    free_bytes = residual[:, 0]
    for i, demand in enumerate(demands):
        best = np.where(free_bytes >= demand[0], residual @ demand, -np.inf).argmax()
        bins[i] = best = best if free_bytes[best] >= demand[0] else free_bytes.argmax()
        residual[best] -= demand
    return bins


def _assign_groups_to_shards(
    groups: DataFrame, totals: dict[str, int], n_shards: int, groups_per_lane: int
) -> DataFrame:
    """Map each ``text_key`` to a ``shard``."""
    shares = groups.selectExpr(
        "text_key", *(f"{name} / {totals[name]} AS {name}" for name in _LOAD_AGGREGATES)
    )
    is_heavy = (
        f"greatest({', '.join(_LOAD_AGGREGATES)}) * {n_shards * _PARTS_PER_SHARD} > 1"
    )
    loads = np.zeros((n_shards, len(_LOAD_AGGREGATES)))
    heavy = store(
        _bin_pack_groups(
            shares.filter(is_heavy).selectExpr("*", "0L AS lane"),
            _compute_remaining_shares(loads),
        )
    )
    for shard, *load in heavy.groupBy("shard").sum(*_LOAD_AGGREGATES).collect():
        loads[shard] = load
    lane_expr = (
        f"pmod(xxhash64(text_key), {totals['n_groups'] // groups_per_lane + 1}) AS lane"
    )
    # Round the loads so that floating-point summation order cannot affect tie-breaking.
    light = _bin_pack_groups(
        shares.filter(f"NOT ({is_heavy})").selectExpr("*", lane_expr),
        _compute_remaining_shares(loads.round(12)),
    )
    return heavy.union(light).select("text_key", "shard")


def _compute_remaining_shares(loads: np.ndarray) -> np.ndarray:
    """Compute each shard's share of the unassigned load using water-filling."""
    levels = (
        1 - loads.sum(axis=0) + np.sort(loads, axis=0).cumsum(axis=0)
    ) / np.arange(1, len(loads) + 1)[:, None]
    headroom = (levels.min(axis=0) - loads).clip(np.finfo(float).eps)
    return headroom / headroom.sum(axis=0)


def _bin_pack_groups(groups: DataFrame, capacity_shares: np.ndarray) -> DataFrame:
    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by([("bytes", "descending"), ("text_key", "ascending")])
        demands = np.column_stack([lane[name].to_numpy() for name in _LOAD_AGGREGATES])
        jittered_ranks = np.arange(len(lane)) * np.random.default_rng(0).random(
            len(lane)
        )
        order = np.argsort(-demands.sum(axis=1), kind="stable")[
            np.argsort(jittered_ranks)
        ]
        # Rotate the shard order per lane so that the lanes' small remainders do not accumulate in one shard.
        shards = np.roll(
            np.arange(len(capacity_shares), dtype=np.int32), lane["lane"][0].as_py()
        )
        assignments = shards[
            pack_vectors(demands[order], capacity_shares[shards] * demands.sum(axis=0))
        ]
        return lane.take(order).append_column("shard", [assignments])

    return groups.groupBy("lane").applyInArrow(
        pack_lane, groups.selectExpr("*", "0 AS shard").schema.toNullable()
    )


def _assign_slots(assigned: DataFrame, n_buckets: int) -> DataFrame:
    """Number each shard's rows within hash buckets and add bucket offsets, so that no task sorts a whole shard."""
    assigned = assigned.selectExpr("*", f"pmod(lot, {n_buckets}) AS bucket")
    bucket_offsets = (
        assigned.groupBy("shard", "bucket")
        .agg(*named(n="count(*)"))
        .selectExpr(
            "shard",
            "bucket",
            "sum(n) OVER (PARTITION BY shard ORDER BY bucket) - n AS first_slot",
        )
    )
    numbered = assigned.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY shard, bucket ORDER BY lot, text_key) AS number",
    )
    return numbered.join(store(bucket_offsets), ["shard", "bucket"]).selectExpr(
        "*", "first_slot + number - 1 AS slot"
    )
