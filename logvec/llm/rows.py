"""What the corpus operators share: input columns, batch size, work folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvec.session import ensure_context_checkpoint_dir, run_folder

# Rows handed to Python at a time. Texts may be a megabyte each, so batches of
# documents stay far below Spark's default of 10,000 rows.
ROWS_PER_BATCH = 1000


def prepare(spark: SparkSession, rows_per_batch: int = ROWS_PER_BATCH) -> None:
    """Keep Python batches small and let ``checkpoint`` find the shared folder."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows_per_batch))
    ensure_context_checkpoint_dir(spark)


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` only; a null text counts as an empty one."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage: later steps reread files instead of recomputing, and a
    lost executor costs no more than its running tasks.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
