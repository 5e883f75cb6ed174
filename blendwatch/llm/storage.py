"""Stored intermediates: tables written once to the folder all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame

from blendwatch.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never replays the plan behind them. A session on a single machine gets a
    folder of its own if it has none; on a cluster ``spark.checkpoint.dir`` must name one.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="blendwatch-checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)
    path = f"{folder.rstrip('/')}/llm-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
