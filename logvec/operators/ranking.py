"""Order-based numbering and top-k selection that scale past one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_index(df: DataFrame, order: list[Column], name: str = "index",
                partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, ... in ``order`` across the whole DataFrame.

    A global ``row_number`` would pull every row into one task. Instead rows are
    range-partitioned and sorted, and their places are pinned with a reliable
    checkpoint (a lost executor cannot reshuffle rows into other ranges). A row's number
    is its place in its range plus the rows of all earlier ranges; only that small
    table of range sizes, one row each, is joined back.
    """
    from logvec.session import ensure_context_checkpoint_dir

    spark = df.sparkSession
    ensure_context_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The id holds the partition number above its lowest 33 bits and the row's place in them.
    placed = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_id", F.monotonically_increasing_id())
              .checkpoint(eager=True)
              .withColumn("_range", F.shiftright("_id", 33)))
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_offset"))
    return (placed.join(F.broadcast(offsets), "_range")
            .withColumn(name, F.col("_offset") + F.col("_id").bitwiseAND(F.lit(2**33 - 1)))
            .drop("_id", "_range", "_offset"))


def register(rows: DataFrame, path: str, key: str, order: list[str], name: str = "index") -> DataFrame:
    """Give each new ``key`` the next free numbers in a lasting table; return the table.

    ``rows`` (one to a key) whose key the table at ``path`` lacks are appended in
    ``order``, numbered on from the last one. What is there never changes, so numbers can
    serve as labels of trained models, and doing it again adds nothing.
    """
    spark = rows.sparkSession
    schema = ", ".join(f"`{column}` {kind}" for column, kind in [*rows.dtypes, (name, "int")])
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
    known = spark.read.schema(schema).parquet(path)
    taken = known.count()
    fresh = dense_index(rows.join(known.select(key), key, "left_anti"), [F.col(c).asc() for c in order], name)
    (fresh.withColumn(name, (F.col(name) + taken).cast("int")).select(*rows.columns, name)
     .write.mode("append").parquet(path))
    return spark.read.schema(schema).parquet(path)


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int,
          rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    The rank filter is planned as a partial per-task top-k before the shuffle
    (window group limit), so even a group holding most rows sends at most k
    rows per map task to its reducer.
    """
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(w))
            .where(F.col(rank) <= k))
