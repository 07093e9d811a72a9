"""Sharding through fixed virtual slots.

Records hash into a fixed number of slots; a small map says which shard holds
each slot.  Balancing shards edits the map and moves whole slots, while a
record's slot never changes.  Each edit is a new version of the map.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlytics.session import run_folder

SLOTS = 16_384
ROW_BYTES = 16
"""What a record takes in a shard besides its text."""


def slotted(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size in bytes, CRC-32 of the text and virtual slot of each row.

    A null text has size ``ROW_BYTES`` and the CRC-32 of an empty one.
    Columns besides doc_id and text are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def slot_sizes(rows: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Bytes and rows of every virtual slot, 0 where it is empty, so that a map
    made from them also places later records."""
    used = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    every = rows.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(used, "virtual_slot", "left").fillna(0, ["bytes", "rows"])


def balanced_map(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """virtual_slot, shard (0 to ``shards`` - 1) and version of a map with
    shards of near equal bytes.

    ``current`` is the map to edit: each of its shards keeps slots up to its
    share of all bytes, and only the rest moves.  Without it, every slot is
    placed anew.  Slots are placed largest first, each in the emptiest shard,
    and empty slots in turn, so that what they will hold is spread as well.
    There is one row per slot, so all of this is a few thousand rows however
    large the records are.
    """
    if current is None:
        current = sizes.select("virtual_slot", F.lit(None).cast("int").alias("shard"), F.lit(0).alias("version"))
    known = sizes.select("virtual_slot", "bytes").join(current, "virtual_slot", "left")
    largest_first = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    stays = (F.col("shard") < shards) & (F.sum("bytes").over(largest_first) <= share)
    slots = known.select("virtual_slot", "bytes", F.when(stays, F.col("shard")).alias("shard"), F.max("version").over(Window.partitionBy()).alias("last"))
    slot = F.struct((-F.col("bytes")).alias("less"), "virtual_slot", "shard")
    gathered = slots.agg(F.array_sort(F.collect_list(slot)).alias("slots"), (F.coalesce(F.max("last"), F.lit(0)) + 1).alias("version"))
    kept = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda shard: F.aggregate("slots", F.lit(0).cast("long"), lambda held, s: held + F.when(s["shard"] == shard, -s["less"]).otherwise(0)),
    )
    placed = F.aggregate("slots", F.struct(kept.alias("held"), F.array().cast("array<int>").alias("shards")), _place, lambda state: state["shards"])
    return gathered.select("version", F.explode(F.arrays_zip("slots", placed.alias("shards"))).alias("slot")).select(
        F.col("slot.slots.virtual_slot").alias("virtual_slot"), F.col("slot.shards").alias("shard"), "version"
    )


def _place(state: Column, slot: Column) -> Column:
    """Put a slot without a shard where the fewest bytes are held, or an empty
    one in the next shard in turn."""
    held = state["held"]
    emptiest = F.when(slot["less"] == 0, F.size(state["shards"]) % F.size(held)).otherwise(F.array_position(held, F.array_min(held)) - 1).cast("int")
    moved = F.transform(held, lambda n, shard: n + F.when(slot["shard"].isNull() & (shard == emptiest), -slot["less"]).otherwise(0))
    return F.struct(moved.alias("held"), F.concat(state["shards"], F.array(F.coalesce(slot["shard"], emptiest))).alias("shards"))


def sharded(rows: DataFrame, sizes: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add to each slotted row its shard and its place there, gapless from 0.

    A row's place is its place in its virtual slot, by doc_id, after the rows
    of the shard's earlier slots; no task sorts a whole shard.
    """
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    first = slot_map.join(sizes, "virtual_slot").select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first"))
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return rows.withColumn("in_slot", in_slot).join(first, "virtual_slot").withColumn("slot", F.col("first") + F.col("in_slot") - 1)


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 40) -> DataFrame:
    """All ``documents`` in shards of near equal bytes.

    ``next_shard`` is the shard of each once the map is edited for one shard
    more.  ``grown_shard`` is null: it belongs to laws by which the key alone
    decides, and here the sizes do.
    """
    rows = slotted(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    folder = run_folder(spark, "slot_map")
    sizes_path, map_path, grown_path = f"{folder}/sizes", f"{folder}/map/version=1", f"{folder}/map/version=2"
    slot_sizes(rows).coalesce(1).write.parquet(sizes_path)
    sizes = spark.read.parquet(sizes_path)
    balanced_map(sizes, shards).drop("version").coalesce(1).write.parquet(map_path)
    slot_map = spark.read.parquet(map_path)
    balanced_map(sizes, shards + 1, slot_map.withColumn("version", F.lit(1))).drop("version").coalesce(1).write.parquet(grown_path)
    grown = spark.read.parquet(grown_path).withColumnRenamed("shard", "next_shard")
    placed = sharded(rows, sizes, slot_map).join(F.broadcast(grown), "virtual_slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "next_shard", "virtual_slot")
