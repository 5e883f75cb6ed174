"""Result tables and single files on the cluster's shared storage.

A table never loses rows, whenever a job stops. Every write puts its Parquet files into a
folder of its own, partitioned by the table's natural keys (tenant, cycle). Then a new
version file names the folder that now holds each partition. Readers go by the newest
version, so they see a write whole or not at all, and earlier files stay as they are:

    <table>/data/write_id=<id>/tenant_id=<tenant>/cycle=<cycle>/part-*.parquet
    <table>/versions/00000007.json

Read tables with ``read_table``. One job at a time may write to a table. Folders that no
reader needs any more are listed by ``unused_folders``, for a clean-up between jobs.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendwatch.session import cut_lineage


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Where results go: ``out_dir``, else a folder under the session's
    warehouse directory (the cluster's shared storage for tables)."""
    if out_dir:
        return out_dir.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return f"{warehouse.rstrip('/')}/blendwatch"


def table_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{output_root(spark, out_dir)}/{name}"


# -------------------------------------------------------------- file system

def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file (on any Hadoop file system)."""
    p, fs = _fs_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return fs.exists(p)


def _below(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Paths below ``folder`` that match ``pattern``, relative to it and sorted."""
    p, fs = _fs_path(spark, folder)
    depth = pattern.count("/") + 1
    found = fs.globStatus(_fs_path(spark, f"{folder}/{pattern}")[0]) if fs.exists(p) else None
    return sorted("/".join(x.getPath().toString().split("/")[-depth:]) for x in found or [])


def _replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Give a file that this run made its final name, in one step even if there is one."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    (old, _), (new, fs) = _fs_path(spark, source), _fs_path(spark, target)
    if not fs.exists(new):
        fs.mkdirs(new.getParent())
        if fs.rename(old, new):
            return
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(old), fs.makeQualified(new), options)


# ------------------------------------------------------------------- tables

def _newest(spark: SparkSession, path: str) -> tuple[int, dict | None]:
    """Number and content of a table's newest version."""
    versions = _below(spark, f"{path}/versions", "*.json")
    if not versions:
        return 0, None
    text = spark.read.text(f"{path}/versions/{versions[-1]}", wholetext=True).first()[0]
    return int(versions[-1].removesuffix(".json")), json.loads(text)


def _publish(spark: SparkSession, path: str, number: int, schema: T.StructType, folders: dict[str, str]) -> None:
    """Make ``folders`` (partition: write) the table's content. This is the last step of a
    write; before it, nothing that readers see has changed."""
    target = f"{path}/versions/{number:08d}.json"
    if exists(spark, target):
        raise RuntimeError(f"another job has written to {path} in the meantime; run this one again")
    draft = f"{path}/versions/.{uuid.uuid4().hex}"
    p, fs = _fs_path(spark, draft)
    out = fs.create(p)
    out.write(bytearray(json.dumps({"schema": schema.jsonValue(), "folders": folders}).encode()))
    out.close()
    _replace_file(spark, draft, target)


def _write(df: DataFrame, path: str, partition_cols: list[str], number: int, kept: dict[str, str]) -> DataFrame:
    spark = df.sparkSession
    write = f"write_id={uuid.uuid4().hex}"
    folder = f"{path}/data/{write}"
    rows = df.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols) if partition_cols else df.write
    rows.parquet(folder)
    partitions = _below(spark, folder, "/".join(f"{c}=*" for c in partition_cols)) if partition_cols else [""]
    _publish(spark, path, number + 1, df.schema, kept | dict.fromkeys(partitions, write))
    return spark.read.schema(df.schema).parquet(folder).select(*df.columns)


def write_partitions(df: DataFrame, path: str, partition_cols) -> DataFrame:
    """Replace the partitions that ``df`` holds, leave the others, and return the rows
    just written (so callers continue from the stored rows, not the lineage).

    Rows are rebalanced on the partition columns first, so each table
    partition is written by few tasks (few files) while adaptive execution
    still splits a partition that holds a large share of the rows."""
    number, version = _newest(df.sparkSession, path)
    return _write(df, path, list(partition_cols), number, version["folders"] if version else {})


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a whole (small) table and return its rows."""
    return _write(df, path, [], _newest(df.sparkSession, path)[0], {})


def has_table(spark: SparkSession, path: str) -> bool:
    return _newest(spark, path)[1] is not None


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` as its last finished write left it."""
    _, version = _newest(spark, path)
    if version is None:
        raise FileNotFoundError(f"no table at {path}")
    schema = T.StructType.fromJson(version["schema"])
    folders = [f"{path}/data/{write}/{partition}".rstrip("/") for partition, write in version["folders"].items()]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{path}/data").parquet(*folders).select(*schema.names)


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Partition folders of earlier or unfinished writes that the newest version of a
    table doesn't use. They can be removed when no job is reading the table."""
    _, version = _newest(spark, path)
    used = {f"{write}/{partition}".rstrip("/") for partition, write in version["folders"].items()} if version else set()
    depth = max((x.count("/") for x in used), default=0)
    return [f"{path}/data/{x}" for x in _below(spark, f"{path}/data", "write_id=*" + "/*=*" * depth) if x not in used]


def upsert_partitions(new: DataFrame, path: str, key, partition_cols) -> DataFrame:
    """Upsert ``new`` into the table at ``path`` by ``key``: rewrite only the partitions
    ``new`` touches, keeping their rows whose key is not in ``new``. Returns the table."""
    spark = new.sparkSession
    key, partition_cols = list(key), list(partition_cols)
    number, version = _newest(spark, path)
    merged = new
    if version:
        new = cut_lineage(new)
        touched = new.select(*partition_cols).distinct()
        kept = read_table(spark, path).join(F.broadcast(touched), partition_cols, "left_semi").join(new.select(*key), key, "left_anti")
        merged = new.unionByName(kept.select(*new.columns))
    _write(merged, path, partition_cols, number, version["folders"] if version else {})
    return read_table(spark, path)


# -------------------------------------------------------------- single files

def write_files(lines: DataFrame, path: str) -> None:
    """Write text files, one for each ``tenant_id`` and ``file``: its ``header`` line, if it
    has one, then the others in the order of ``ord``.

    Lines are sorted in parallel, whatever the size of a file, and its parts are then
    joined. A finished file takes the place of an earlier one in one step."""
    spark = lines.sparkSession
    order = ["tenant_id", "file", F.col("header").desc(), "ord"]
    parts = f"{path}/_parts-{uuid.uuid4().hex}"
    lines.repartitionByRange(*order).sortWithinPartitions(*order).select("tenant_id", "file", "line").write.partitionBy("tenant_id", "file").text(parts)
    files: dict[str, list[str]] = {}
    for part in _below(spark, parts, "tenant_id=*/file=*/part-*"):
        folder, _ = part.rsplit("/", 1)
        files.setdefault(folder, []).append(f"{parts}/{part}")

    def finish(folder: str) -> None:
        _replace_file(spark, _joined(spark, files[folder]), f"{path}/{folder.replace('/file=', '/')}")

    with ThreadPoolExecutor(16) as pool:  # each file takes a few calls to the file system
        list(pool.map(finish, files))
    p, fs = _fs_path(spark, parts)
    fs.delete(p, True)


def _joined(spark: SparkSession, pieces: list[str]) -> str:
    """One file with the content of all ``pieces``; it streams through a small buffer."""
    if len(pieces) == 1:
        return pieces[0]
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    whole = f"{pieces[0]}.whole"
    p, fs = _fs_path(spark, whole)
    out = fs.create(p)
    for piece in pieces:
        source = fs.open(_fs_path(spark, piece)[0])
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, conf, False)
        source.close()
    out.close()
    return whole
