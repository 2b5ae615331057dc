"""Shards of near-equal bytes from a k-d tree over document metadata.

The documents are split again and again at the weighted median of the dimension
in which they spread most, until every leaf is one shard.  Documents that are
alike in length, language and source so end up together, and readers that want
only some of them can skip shards.  Medians come from histograms of bytes, so a
node of any size is summed in parallel.  Equal texts share the coordinates of
their group and stay together unless the cut has to go through the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.llm.staging import staged
from ledgerlens.llm.thresholds import fill, spend, within

#: Bytes a stored document needs besides its text.
ROW_BYTES = 16
#: Share of a node's bytes by which a cut may miss its median.
SLACK = 0.0005
DIMENSIONS = ("length", "lang", "source")
ROWS_PER_CHUNK = 100_000


def _sized(docs: DataFrame) -> DataFrame:
    """Narrow rows: id, bytes, checksum and the coordinates, each 16 bits."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.octet_length(text).cast("long") + ROW_BYTES
    rows = staged(docs.select("doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                              F.xxhash64(text).alias("text_hash"), "lang", "source"), "sharding_sizes")
    groups = rows.groupBy("text_hash").agg(F.min("lang").alias("lang"), F.min("source").alias("source"))
    code = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << 16))
    return (rows.drop("lang", "source").join(groups, "text_hash")
            .select("doc_id", "size", "text_crc32", "text_hash",
                    F.floor(F.log2("size") * 1024).alias("length"), code("lang").alias("lang"),
                    code("source").alias("source")))


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """doc_id, size, text_crc32, text_hash and shard of every document.

    A null text counts as empty.  Repeated rows go to the same shard."""
    rows = staged(_sized(docs).withColumns({"first": F.lit(0), "leaves": F.lit(n_shards)}), "sharding_nodes")
    spread = rows.agg(*[(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS]).first()
    for _ in range(max(0, n_shards - 1).bit_length()):
        # A node covers the shards from ``first`` on; its left part gets half of them, rounded down.
        widths = [F.struct(((F.max(d) - F.min(d)) / max(spread[d] or 0, 1)).alias("w"), F.lit(d).alias("d"))
                  for d in DIMENSIONS]
        nodes = staged(rows.filter("leaves > 1").groupBy(F.col("first").alias("grp"), "leaves")
                       .agg(F.sum("size").alias("size"), F.greatest(*widths)["d"].alias("widest"))
                       .withColumn("part", F.floor(F.col("leaves") / 2).cast("int"))
                       .withColumn("left", F.col("size") * F.col("part") / F.col("leaves")), "sharding_medians")
        along = F.coalesce(*[F.when(F.col("widest") == d, F.col(d)) for d in DIMENSIONS])
        place = (F.shiftleft(along, 44) + F.shiftleft(F.shiftrightunsigned("text_hash", 40), 20)
                 + F.shiftrightunsigned(F.xxhash64("doc_id"), 44))
        placed = rows.join(nodes.select(F.col("grp").alias("first"), "widest", "part"), "first", "left")
        placed = placed.withColumn("place", place)
        splitting = placed.filter("part is not null").select(F.col("first").alias("grp"), "place", "size")
        cuts = fill(splitting, spend(splitting, nodes.select("grp", "left"), SLACK)).withColumnRenamed("grp", "first")
        right = ~within(F.col("place"))
        rows = staged(placed.join(cuts, "first", "left").select(
            *[c for c in rows.columns if c not in ("first", "leaves")],
            F.when(right, F.col("first") + F.col("part")).otherwise(F.col("first")).alias("first"),
            F.when(right, F.col("leaves") - F.col("part")).otherwise(F.coalesce("part", "leaves")).alias("leaves")),
            "sharding_nodes")
    return rows.select("doc_id", "size", "text_crc32", "text_hash", F.col("first").alias("shard"))


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``slot``, counting from 0 without gaps in each shard.

    A shard is counted in chunks, so no task orders a whole one."""
    chunks = rows.count() // ROWS_PER_CHUNK + 1
    cut = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (cut.groupBy("shard", "chunk").count()
               .select("shard", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    slot = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id")) - 1
    return (cut.withColumn("slot", slot).join(offsets, ["shard", "chunk"])
            .withColumn("slot", F.col("slot") + F.col("offset")).drop("chunk", "offset"))


def shard_manifest(docs: DataFrame, n_shards: int = 40) -> DataFrame:
    """Per document: doc_id, size in bytes, text_crc32, the law the shards follow, shard, slot and grown_shard.

    Shards by bytes are laid out anew when their number changes, so grown_shard is null."""
    return numbered(assign_shards(docs, n_shards)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def sharded(docs: DataFrame, n_shards: int = 40) -> DataFrame:
    """``docs`` with their own columns and ``shard``."""
    shards = (assign_shards(docs, n_shards).groupBy("doc_id", "text_hash").agg(F.min("shard").alias("shard"))
              .select(F.struct("*").alias("__to")))
    same = (docs["doc_id"].eqNullSafe(F.col("__to.doc_id"))
            & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == F.col("__to.text_hash")))
    return docs.join(shards, same).select(*[docs[c] for c in docs.columns if c != "shard"], F.col("__to.shard").alias("shard"))
