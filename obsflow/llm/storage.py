"""Cutting lineage through files in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps start from files that outlive any executor, and plans built in loops stay short.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Ids that may be sent to every executor: some 30 MB there.
BROADCAST_IDS = 2_000_000


def select_ids(docs: DataFrame, doc_id: str, ids: DataFrame, keep: bool = True) -> DataFrame:
    """Rows of ``docs`` whose id is (or, without ``keep``, is not) in the one column of ``ids``.

    Up to BROADCAST_IDS counted ids go to the documents, so that texts are not shuffled for a few of
    them; more are joined by shuffling both sides.
    """
    ids = ids.toDF("__id").distinct()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, F.col(doc_id) == F.col("__id"), "left_semi" if keep else "left_anti")
