"""Row replication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from hopledger.session import get_shuffle_partitions

COPIES_PER_CHUNK = 10_000


def replicate_rows(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Replicate each row `count` times, numbering the copies from 1 in `index_col`. The count must be positive.

    Indices are generated in small chunks distributed across tasks, so a large count causes neither a large array
    nor a straggler task. The partition count is explicit because adaptive execution sees only the small input.
    """
    num_copies = count.cast("long")
    chunks_df = df.withColumn(
        "_run", explode(sequence(lit(1), num_copies, lit(COPIES_PER_CHUNK)))
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks_df.columns
    )
    indices = sequence("_run", least(col("_run") + COPIES_PER_CHUNK - 1, num_copies))
    return repartitioned_df.withColumn(index_col, explode(indices)).drop("_run")
