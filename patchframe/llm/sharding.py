"""Sharding by fixed virtual slots.

Every record hashes into one of a fixed number of slots. Shards own slots, not
records: a versioned table maps slots to shards and only that small table is
edited when loads change, so most records stay where they are.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patchframe.llm.tables import read_table
from patchframe.session import work_path

SLOTS = 4096

# One fold over the slots, largest first. A slot stays on its shard while that shard
# is below its capacity, and otherwise goes to the shard with the least load.
PLACE_SLOTS = """
aggregate(
  slots,
  named_struct('loads', array_repeat(0L, {shards}), 'placed', cast(array() as array<struct<slot:int,shard:int>>)),
  (state, s) -> transform(
    array(if(s.kept is not null and s.kept < {shards}
               and element_at(state.loads, coalesce(s.kept, 0) % {shards} + 1) + s.bytes <= capacity,
             s.kept,
             cast(array_position(state.loads, array_min(state.loads)) - 1 as int))),
    target -> named_struct(
      'loads', transform(state.loads, (load, i) -> if(i = target, load + s.bytes, load)),
      'placed', concat(state.placed, array(named_struct('slot', s.slot, 'shard', target)))))[0],
  state -> state.placed)
"""


def virtual_slot(key: str, slots: int = SLOTS):
    """The slot of a record key: fixed for all time, whatever the number of shards."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Bytes and records of every slot, from the columns ``vslot`` and ``size``; empty slots have zeros."""
    loads = records.groupBy("vslot").agg(F.sum("size").alias("bytes"), F.count("*").alias("records"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("vslot"))
    return every.join(loads, "vslot", "left").fillna(0, ["bytes", "records"])


def edit_slot_map(loads: DataFrame, previous: DataFrame | None, shards: int, tolerance: float = 0.002) -> DataFrame:
    """Place every slot on a shard: (vslot, shard).

    With a previous map only the slots that overfill their shard by more than
    ``tolerance``, or whose shard is gone, move. The fold runs over one row that
    holds all slots; their number is a fixed parameter and never grows with the data.
    """
    if previous is None:
        loads = loads.withColumn("kept", F.lit(None).cast("int"))
    else:
        loads = loads.join(previous.select("vslot", F.col("shard").alias("kept")), "vslot", "left")
    entry = F.struct((-F.col("bytes")).alias("rank"), F.col("vslot").alias("slot"), "bytes", "kept")
    one = loads.agg(F.array_sort(F.collect_list(entry)).alias("slots"),
                    F.ceil(F.sum("bytes") * ((1 + tolerance) / shards)).alias("capacity"))
    placed = one.select(F.explode(F.expr(PLACE_SLOTS.format(shards=int(shards)))).alias("p"))
    return placed.select(F.col("p.slot").alias("vslot"), F.col("p.shard").alias("shard"))


def current_map(spark: SparkSession, path: str) -> tuple[int, DataFrame | None]:
    """The latest version of a stored slot map and its rows; (0, None) when there is none yet."""
    try:
        versions = spark.read.parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return 0, None
    latest = versions.agg(F.max("version")).first()[0]
    return int(latest), versions.filter(F.col("version") == latest).select("vslot", "shard")


def rebalance(loads: DataFrame, path: str, shards: int) -> DataFrame:
    """Bring the stored slot map up to date with the loads and return it as (vslot, shard).

    A new version is appended only when a slot moves; earlier versions stay readable.
    """
    spark = loads.sparkSession
    version, previous = current_map(spark, path)
    edited = edit_slot_map(loads, previous, shards)
    if previous is None or not edited.exceptAll(previous).isEmpty():
        version += 1
        edited.coalesce(1).withColumn("version", F.lit(version)).write.mode("append").parquet(path)
    return current_map(spark, path)[1]


def shard_records(records: DataFrame, map_path: str, shards: int, key: str = "doc_id", text: str = "text",
                  slots: int = SLOTS) -> DataFrame:
    """Assign every record to a shard so that the shards hold nearly equal bytes.

    Returns key, size (UTF-8 bytes of the text plus 1; a null text has none),
    text_crc32 (null text: that of an empty one), vslot, shard and place, the
    record's position in its shard, gapless from 0. Null keys share one slot;
    repeated keys stay together. An empty table gives no rows.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    sized = records.select(F.col(key), (F.octet_length(content) + 1).cast("long").alias("size"),
                           F.crc32(content.cast("binary")).alias("text_crc32"),
                           virtual_slot(key, slots).alias("vslot"))
    loads = slot_loads(sized.select("vslot", "size"), slots)
    placed = rebalance(loads, map_path, shards)
    before = Window.partitionBy("shard").orderBy("vslot").rowsBetween(Window.unboundedPreceding, -1)
    owners = placed.join(loads, "vslot").select(
        "vslot", "shard", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("first_place"))
    order = Window.partitionBy("vslot").orderBy(key, "text_crc32", "size")
    # owners has one short row per slot, and their number is fixed
    return (sized.withColumn("within", F.row_number().over(order) - 1)
            .join(F.broadcast(owners), "vslot")
            .select(key, "size", "text_crc32", "vslot", "shard",
                    (F.col("first_place") + F.col("within")).alias("place")))


def shard_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spread all documents over eight shards of nearly equal bytes."""
    placed = shard_records(read_table(spark, source_dir, "documents"), work_path(spark, source_dir, "slot_map"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("place").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                         "vslot")
