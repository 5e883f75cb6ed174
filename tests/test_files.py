"""Tables that survive a stop at any moment, and exports as single files."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from blendwatch.plans import ingest as IN
from blendwatch.sinks import files as FI


class Stopped(Exception):
    pass


def stop(*_args, **_kwargs):
    raise Stopped


def rows_of(spark, path):
    return sorted(tuple(r) for r in FI.read_table(spark, path).collect())


def frame(spark, rows):
    return spark.createDataFrame(rows, "k int, tenant string, v int")


def test_partitions_are_replaced_and_others_stay(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    assert not FI.has_table(spark, path)
    with pytest.raises(FileNotFoundError):
        FI.read_table(spark, path)
    odd = "a/b=c%20 {x}[1]*?"  # a made-up name with characters that mean something in paths
    FI.write_partitions(frame(spark, [(1, "a", 1), (2, "b", 1), (3, odd, 1), (4, None, 1)]), path, ["tenant"])
    written = FI.write_partitions(frame(spark, [(5, "b", 2), (6, odd, 2)]), path, ["tenant"])
    assert sorted(tuple(r) for r in written.collect()) == [(5, "b", 2), (6, odd, 2)]
    assert rows_of(spark, path) == [(1, "a", 1), (4, None, 1), (5, "b", 2), (6, odd, 2)]
    assert len(FI.unused_folders(spark, path)) == 2
    assert FI.write_partitions(frame(spark, []), path, ["tenant"]).count() == 0
    assert len(rows_of(spark, path)) == 4
    FI.write_table(frame(spark, []), path)
    assert rows_of(spark, path) == []


@pytest.mark.parametrize("moment", ["_below", "_publish", "_replace_file"])
def test_a_stopped_upsert_loses_no_row(spark, scratch_dir, monkeypatch, moment):
    """The second input covers a part of a partition. Its job stops after its files are
    written, before its version is, or just before that gets its name."""
    path = f"{scratch_dir}/t"
    FI.upsert_partitions(frame(spark, [(1, "a", 1), (2, "a", 1), (3, "b", 1)]), path, ["k"], ["tenant"])
    before, new = rows_of(spark, path), frame(spark, [(2, "a", 2), (4, "a", 2)])
    with monkeypatch.context() as patch:
        if moment == "_below":  # called again only once the files are there
            newest = FI._newest(spark, path)
            patch.setattr(FI, "_newest", lambda *_: newest)
        table = FI.read_table(spark, path)
        patch.setattr(FI, "read_table", lambda *_: table)
        patch.setattr(FI, moment, stop)
        with pytest.raises(Stopped):
            FI.upsert_partitions(new, path, ["k"], ["tenant"])
    assert len(glob.glob(f"{path}/data/*/tenant=a")) == 2
    assert rows_of(spark, path) == before
    for _ in range(2):
        FI.upsert_partitions(new, path, ["k"], ["tenant"])
        assert rows_of(spark, path) == [(1, "a", 1), (2, "a", 2), (3, "b", 1), (4, "a", 2)]


def test_a_second_writer_is_told(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/t"
    FI.write_partitions(frame(spark, [(1, "a", 1)]), path, ["tenant"])
    earlier = FI._newest(spark, path)
    FI.write_partitions(frame(spark, [(2, "b", 1)]), path, ["tenant"])
    with monkeypatch.context() as patch:
        patch.setattr(FI, "_newest", lambda *_: earlier)
        with pytest.raises(RuntimeError, match="another job"):
            FI.write_partitions(frame(spark, [(3, "c", 1)]), path, ["tenant"])
    assert rows_of(spark, path) == [(1, "a", 1), (2, "b", 1)]


def test_a_stopped_ingest_keeps_customers_that_it_did_not_cover(spark, scratch_dir, monkeypatch):
    """A later delivery holds one of a tenant's two customers."""
    columns = "feedback_id long, tenant_id string, customer_id string, actual_churned int, feedback_date date, reported_at timestamp_ntz"
    first = spark.createDataFrame([(1, "t", "x", 1, None, None), (2, "t", "y", 0, None, None)], columns)
    later = spark.createDataFrame([(3, "t", "x", 0, None, None)], columns)
    path = f"{scratch_dir}/feedback"
    IN.ingest_feedback(first, scratch_dir)
    publish = FI._publish
    with monkeypatch.context() as patch:
        patch.setattr(FI, "_publish", lambda s, p, *rest: stop() if p == path else publish(s, p, *rest))
        with pytest.raises(Stopped):
            IN.ingest_feedback(later, scratch_dir)
    assert {r.customer_id: r.actual_churned for r in FI.read_table(spark, path).collect()} == {"x": 1, "y": 0}
    assert {r.customer_id: r.actual_churned for r in IN.ingest_feedback(later, scratch_dir).collect()} == {"x": 0, "y": 0}


def test_exports_are_single_files(spark, scratch_dir):
    """Small tasks cut the sorted lines into many parts; each file has them all once."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    path = f"{scratch_dir}/out"
    try:
        for n in (5000, 3):
            rows = spark.range(n).select(
                F.lit("t1").alias("tenant_id"), F.lit("big.csv").alias("file"), F.lit(False).alias("header"),
                F.format_string("%05d", "id").alias("ord"), F.format_string("%05d,é", "id").alias("line"))
            others = spark.createDataFrame(
                [("t1", "big.csv", True, "", "id,x"), ("t2", "big.csv", True, "", "id"), ("t2", "one.json", False, "", '{"a":1}')], rows.schema)
            FI.write_files(rows.repartition(7).unionByName(others), path)
            with open(f"{path}/tenant_id=t1/big.csv", encoding="utf-8") as file:
                assert file.read().splitlines() == ["id,x", *(f"{i:05d},é" for i in range(n))]
    finally:
        spark.conf.set(key, before)
    found = {os.path.relpath(x, path) for x in glob.glob(f"{path}/**", recursive=True) if os.path.isfile(x)}
    assert found == {"tenant_id=t1/big.csv", "tenant_id=t2/big.csv", "tenant_id=t2/one.json"}
