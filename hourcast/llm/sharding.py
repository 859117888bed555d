"""Partition documents into shards of near-equal size using a fixed number of virtual slots.

A document's slot depends only on its id and never changes. A small map assigns each slot to a
shard. Rebalancing, or changing the number of shards, updates a few entries and writes a new version
of the map, so only the documents in those slots move and earlier layouts remain reproducible.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    split,
    xxhash64,
)

from hourcast.llm.frames import text_or_empty
from hourcast.storage.folders import Folder

DEFAULT_NUM_SLOTS = 4096
BALANCE_TOLERANCE = 0.01

_ID_BYTES = 8
_VERSION_PREFIX = "version-"


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping: ``owners[slot]`` is a shard from 0 to ``shards - 1``."""

    version: int
    shards: int
    owners: tuple[int, ...]


def record_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text, if any, plus its id."""
    return octet_length(text_or_empty()).cast("long") + _ID_BYTES


def update_slot_map(
    docs: DataFrame,
    map_dir: str,
    shards: int,
    *,
    slots: int = DEFAULT_NUM_SLOTS,
    tolerance: float = BALANCE_TOLERANCE,
) -> SlotMap:
    """Create or rebalance the slot map in ``map_dir`` for the given documents and shard count.

    The first call creates a map with ``slots`` slots. Later calls keep that count and reassign
    slots until the shards differ by at most ``tolerance`` times their mean size, or no move
    improves the balance. A new version is written only if the map changed. Only one sum per slot
    is collected to the driver.
    """
    spark = docs.sparkSession
    current = (
        load_slot_map(spark, map_dir)
        if list_versions(spark, map_dir)
        else SlotMap(0, 0, (-1,) * slots)
    )
    if not 1 <= shards <= len(current.owners):
        raise ValueError(
            f"The number of shards must be from 1 to {len(current.owners)}."
        )
    sizes = _collect_slot_totals(docs, len(current.owners), F.sum(record_size()))
    owners = rebalance_slots(current.owners, sizes, shards, tolerance)
    if (shards, owners) == (current.shards, current.owners):
        return current
    updated = SlotMap(max(_numbers(spark, map_dir), default=0) + 1, shards, owners)
    entries = posexplode(_long_array_literal(owners)).alias("virtual_slot", "shard")
    map_df = spark.range(1, numPartitions=1).select(
        entries, lit(shards).alias("shards")
    )
    map_df.write.parquet(_path(map_dir, updated.version))
    return updated


def list_versions(spark: SparkSession, map_dir: str) -> list[int]:
    """List the committed slot map versions (those with a ``_SUCCESS`` marker), oldest first."""
    versions = _numbers(spark, map_dir)
    return [
        version
        for version in versions
        if Folder(spark, _path(map_dir, version)).names("_SUCCESS")
    ]


def load_slot_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> SlotMap:
    """Load a slot map, defaulting to the latest committed version."""
    version = version or max(list_versions(spark, map_dir), default=1)
    entries = sorted(spark.read.parquet(_path(map_dir, version)).collect())
    return SlotMap(version, entries[0].shards, tuple(entry.shard for entry in entries))


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``position``, replacing any columns with these names.

    Positions are zero-based and contiguous within each shard, ordered by slot and then ``doc_id``.
    Rows are numbered per slot, so no task has to hold a whole shard. Rows with the same id,
    including null, share a slot and get consecutive positions ordered by text hash.
    """
    slots = len(slot_map.owners)
    shard_row_counts = [0] * slot_map.shards
    slot_offsets = []
    for shard, n_rows in zip(
        slot_map.owners, _collect_slot_totals(docs, slots, count("*")), strict=True
    ):
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += n_rows
    slot = col("virtual_slot")
    row_in_slot = row_number().over(
        Window.partitionBy(slot).orderBy("doc_id", xxhash64("text"))
    )
    return docs.withColumn("virtual_slot", _slot(slots)).withColumns(
        {
            "shard": _long_array_literal(slot_map.owners)[slot].cast("int"),
            "position": _long_array_literal(slot_offsets)[slot] + row_in_slot - 1,
        }
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, output_dir: str) -> None:
    """Write the documents to a new directory as Parquet, partitioned by ``shard``."""
    sharded = assign_shards(docs, slot_map).sortWithinPartitions("shard", "position")
    sharded.write.partitionBy("shard").parquet(output_dir)


def rebalance_slots(
    owners: Sequence[int],
    sizes: Sequence[int],
    shards: int,
    tolerance: float = BALANCE_TOLERANCE,
) -> tuple[int, ...]:
    """Return a slot-to-shard assignment that balances shard sizes while moving few slots.

    Slots without a valid shard go to the least loaded shard, largest first. Then slots move from
    more heavily loaded shards to the least loaded one for as long as that narrows their gap. Each
    move picks the largest slot that takes neither shard past the mean, falling back to the smallest
    non-empty slot.
    """
    shard_slots: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    loads = [0] * shards

    def assign_slot(shard: int, size: int, slot: int) -> None:
        insort(shard_slots[shard], (size, slot))
        loads[shard] += size

    shard_ids = range(shards)
    for slot in sorted(
        range(len(sizes)), key=lambda s: (owners[s] not in shard_ids, -sizes[s])
    ):
        if owners[slot] in shard_ids:
            assign_slot(owners[slot], sizes[slot], slot)
        else:
            # Distribute empty slots evenly so that future documents are spread across shards.
            assign_slot(
                loads.index(min(loads)) if sizes[slot] else slot % shards,
                sizes[slot],
                slot,
            )

    mean_load = sum(sizes) / shards

    def try_move_slot() -> bool:
        target = loads.index(min(loads))
        for source in sorted(shard_ids, key=lambda shard: -loads[shard]):
            gap = loads[source] - loads[target]
            if gap <= tolerance * mean_load:
                break
            max_size = min(loads[source] - mean_load, mean_load - loads[target])
            index = max(
                bisect_left(shard_slots[source], (max_size + 1,)) - 1,
                bisect_left(shard_slots[source], (1,)),
            )
            if shard_slots[source][index][0] < gap:
                size, slot = shard_slots[source].pop(index)
                loads[source] -= size
                assign_slot(target, size, slot)
                return True
        return False

    while try_move_slot():
        pass
    slot_to_shard = {
        slot: shard for shard in shard_ids for _, slot in shard_slots[shard]
    }
    return tuple(slot_to_shard[slot] for slot in range(len(sizes)))


def _slot(slots: int) -> Column:
    return pmod(xxhash64(col("doc_id").cast("long")), lit(slots)).cast("int")


def _collect_slot_totals(docs: DataFrame, slots: int, agg_expr: Column) -> list[int]:
    totals = dict(docs.groupBy(_slot(slots)).agg(agg_expr).collect())
    return [totals.get(slot, 0) for slot in range(slots)]


def _long_array_literal(values: Iterable[int]) -> Column:
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def _numbers(spark: SparkSession, map_dir: str) -> list[int]:
    return [
        int(name.removeprefix(_VERSION_PREFIX))
        for name in Folder(spark, map_dir).names(_VERSION_PREFIX)
    ]


def _path(map_dir: str, version: int) -> str:
    return f"{map_dir}/{_VERSION_PREFIX}{version:08}"
