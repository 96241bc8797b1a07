"""Link similar members within groups of any size, without materialising all pairs.

Tasks process *tiles* of bounded size. They compare only pairs that aren't yet connected, and emit one edge per member.
A group that fits in one block is a single tile. Larger groups take two passes:

1. The group is hash-partitioned into blocks, and a few members, the *anchors*, are replicated to every block. Members
   connected within their block to the most commonly reached anchor form the group's *core*. They are already in one
   component, so they need no further comparison with each other.
2. The remaining members, flagged in the ``stray`` column, are compared with the whole group, block by block.

A very large group of near-duplicates therefore costs about one comparison per member, and no edge that would merge two
components is missed.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    mode,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from peakcast.llm.batches import split_batches_by_bytes
from peakcast.llm.components import merge_roots
from peakcast.llm.frames import Save, join_summary

_ANCHORS = 8
_SWEEP_ROWS = 8192
_SWEEP_SCHEMA = "group bigint, tile bigint, id bigint, weight double, blocks bigint, anchor boolean, payload binary, root bigint"

# Takes member payloads and returns a function that maps pairs of indices into them to a boolean match mask.
PairPredicate = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def with_group_sizes(members: DataFrame, most_groups: int) -> DataFrame:
    """Add the ``size`` and number of ``blocks`` of each member's ``group``, dropping singleton groups.

    A member's ``weight`` is the fraction of a block that it occupies.
    """
    group_sizes = members.groupBy("group").agg(
        count("*").alias("size"), _blocks_needed().alias("blocks")
    )
    return join_summary(
        members, group_sizes.filter(col("size") > 1), ["group"], most_groups
    )


def find_spanning_links(
    members: DataFrame, test: PairPredicate, save: Save
) -> DataFrame:
    """Return ``(id, root)`` edges with the same connected components as all within-group pairs that pass ``test``.

    ``members`` is the output of ``with_group_sizes``, with an ``id`` and the binary ``payload`` that ``test`` reads.
    """
    first_pass_df = save(_sweep(_assign_blocks_with_anchors(members), test))
    edges = first_pass_df.select("id", "root")
    multi_block_df = first_pass_df.filter(col("blocks") > 1)
    if most_groups := multi_block_df.count():
        tiles = _tile_unconnected_members(
            save(_flag_unconnected_members(multi_block_df, most_groups)), most_groups
        )
        edges = edges.union(
            save(_sweep(tiles, test).select("id", "root").filter("id != root"))
        )
    return edges


def _blocks_needed() -> Column:
    # Decimal sums are order-independent, so a retried task partitions the group the same way.
    return ceil(F.sum(least("weight", lit(1.0)).cast("decimal(7, 6)"))).cast("bigint")


def _hash_block_id(block_count_column: str) -> Column:
    return pmod(xxhash64("id"), col(block_count_column))


def _assign_blocks_with_anchors(members: DataFrame) -> DataFrame:
    is_anchor = (col("blocks") > 1) & (
        pmod(xxhash64("group", "id"), col("size")) < _ANCHORS
    )
    block_ids = when(is_anchor, sequence(lit(0), col("blocks") - 1)).otherwise(
        array(_hash_block_id("blocks"))
    )
    new_columns = {
        "tile": xxhash64("group", "block"),
        "anchor": is_anchor,
        "leads": lit(True),
        "follows": lit(True),
    }
    return members.withColumn("block", explode(block_ids)).withColumns(new_columns)


def _flag_unconnected_members(first_pass_df: DataFrame, most_groups: int) -> DataFrame:
    connected_anchor_id = F.min(when(col("anchor"), col("id"))).over(
        Window.partitionBy("group", "tile", "root")
    )
    is_assigned_tile = col("tile") == xxhash64("group", _hash_block_id("blocks"))
    members = first_pass_df.withColumn("reached", connected_anchor_id).filter(
        is_assigned_tile
    )
    core_anchors = members.groupBy("group").agg(
        mode("reached", deterministic=True).alias("core")
    )
    is_unconnected = coalesce(col("reached") != col("core"), lit(True))
    return join_summary(members, core_anchors, ["group"], most_groups).withColumn(
        "stray", is_unconnected
    )


def _tile_unconnected_members(members: DataFrame, most_groups: int) -> DataFrame:
    block_counts = (
        members.filter("stray")
        .groupBy("group")
        .agg(_blocks_needed().alias("stray_blocks"))
    )
    members = join_summary(members, block_counts, ["group"], most_groups)
    assigned_row = _hash_block_id("stray_blocks")
    assigned_column = _hash_block_id("blocks")
    last_row = when(col("stray"), assigned_row).otherwise(col("stray_blocks") - 1)

    def make_assignment(row: Column, column: Column, is_leader: bool) -> Column:
        return struct(
            xxhash64("group", row, column).alias("tile"), lit(is_leader).alias("leads")
        )

    follower_tiles = transform(
        sequence(lit(0), last_row),
        lambda row: make_assignment(row, assigned_column, False),
    )
    leader_tiles = transform(
        sequence(lit(0), col("blocks") - 1),
        lambda column: make_assignment(assigned_row, column, True),
    )
    assignments = when(col("stray"), concat(leader_tiles, follower_tiles)).otherwise(
        follower_tiles
    )
    return (
        members.drop("tile")
        .select("*", inline(assignments))
        .withColumn("follows", ~col("leads"))
    )


def _sweep(tiles: DataFrame, test: PairPredicate) -> DataFrame:
    projected_df = tiles.select(
        "group",
        "tile",
        "id",
        "weight",
        "blocks",
        "anchor",
        "payload",
        "leads",
        "follows",
    )
    sorted_df = projected_df.repartition("tile").sortWithinPartitions(
        "tile", desc("leads"), "id"
    )
    return sorted_df.mapInArrow(partial(_connect_batches, test), _SWEEP_SCHEMA)


def _connect_batches(
    test: PairPredicate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        second_pass_payloads = batch["payload"].take(
            pa.array(np.arange(len(batch)), mask=batch["blocks"].to_numpy() == 1)
        )
        output_batch = batch.drop_columns(
            ["payload", "leads", "follows"]
        ).append_column("payload", second_pass_payloads)
        yield output_batch.append_column(
            "root", pa.array(_find_tile_components(batch, test))
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in split_batches_by_bytes(batches, "payload", _SWEEP_ROWS):
        combined = pa.concat_batches([*pending, batch])
        tile_ids = combined["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        if last_tile_start:
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _find_tile_components(batch: pa.RecordBatch, test: PairPredicate) -> np.ndarray:
    """Return the smallest id in each row's connected component.

    Leaders (``leads``) are the left side of each comparison and followers (``follows``) the right. Iteration ``n``
    compares followers with their tile's ``n``-th leader, vectorised across all tiles.
    """
    is_match = test(batch["payload"])
    ids, nodes = np.unique(batch["id"].to_numpy(), return_inverse=True)
    roots = np.arange(len(ids))
    tile_ids = batch["tile"].to_numpy()
    is_leader = batch["leads"].to_numpy(zero_copy_only=False)
    followers = np.flatnonzero(batch["follows"].to_numpy(zero_copy_only=False))
    leaders = np.searchsorted(tile_ids, tile_ids[followers])
    while (is_active := (leaders < followers) & is_leader[leaders]).any():
        leaders = leaders[is_active]
        followers = followers[is_active]
        is_unconnected = roots[nodes[leaders]] != roots[nodes[followers]]
        left = leaders[is_unconnected]
        right = followers[is_unconnected]
        if len(left):
            match_mask = is_match(left, right)
            merge_roots(roots, nodes[left[match_mask]], nodes[right[match_mask]])
        leaders = leaders + 1
    return ids[roots[nodes]]
