"""Cut a table into contiguous shards of nearly equal byte size.

Rows are range-sorted by id, each partition's bytes are totalled, and the running
sum of those totals tells every partition where it starts in the whole table. A
row's own offset then decides its shard: shard k holds the offsets from k to k+1
shares of the total.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Beside its text, every stored row takes this many bytes for its id.
ROW_BYTES = 8


def shard_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, stored size and text checksum; texts are not carried further."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id", (F.octet_length(text).cast("bigint") + ROW_BYTES).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))


def balanced_shards(sized: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (row number in the shard, gapless from 0).

    ``sized`` has a ``doc_id`` and a ``size`` column. Shards are contiguous in
    the order of ``doc_id`` and differ from an equal share by less than the
    largest row at either end; a row wider than a share may leave shards empty.
    Rows that repeat an id, a null id included, stay side by side in the order
    of their other columns. An empty table gives no rows.
    """
    rest = [c for c in sized.columns if c != "doc_id"]
    ordered = (sized.repartitionByRange("doc_id", *rest)
               .sortWithinPartitions("doc_id", *rest)
               .withColumn("part", F.spark_partition_id()).checkpoint())
    totals = (ordered.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
              .orderBy("part").toPandas())  # one row for each partition
    total = int(totals["bytes"].sum())
    starts = dict(zip(totals["part"], zip(totals["bytes"].cumsum() - totals["bytes"],
                                          totals["n"].cumsum() - totals["n"])))

    # First offset of every shard but the first.
    cuts = np.array([-(-k * total // shards) for k in range(1, shards)], dtype=np.int64)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        offset = row = None
        for batch in batches:
            if not len(batch):
                continue
            if offset is None:
                offset, row = (int(x) for x in starts[batch["part"].iloc[0]])
            ends = offset + batch["size"].to_numpy().cumsum()
            # The middle of a row decides, so a row goes where most of it lies.
            middle = ends - (batch["size"].to_numpy() + 1) // 2
            yield batch.drop(columns="part").assign(
                shard=np.searchsorted(cuts, middle, side="right").astype("int32"),
                row=row + np.arange(len(batch)))
            offset, row = int(ends[-1]), row + len(batch)

    schema = ", ".join(f"`{c}` {t}" for c, t in sized.dtypes)
    placed = ordered.mapInPandas(place, f"{schema}, shard int, row bigint")
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return (placed.join(F.broadcast(firsts), "shard")  # at most ``shards`` rows
            .select(*sized.columns, "shard", (F.col("row") - F.col("first")).alias("slot")))


def sharded_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Every document with its size, checksum, shard and slot."""
    return balanced_shards(shard_sizes(docs), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
