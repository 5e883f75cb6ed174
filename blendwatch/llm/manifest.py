"""A dataset manifest: one root hash for all documents, and for each document the proof
that it belongs to the dataset as it is.

The documents of a source are the leaves of a tree in which every 16 nodes in a row are
hashed into one; the roots of all sources form one more such tree. A tree grows from the
left: a run of siblings is kept once when it fills up, and from then on belongs to the
witness of every leaf below it. No tree is built in one place. Its leaves are dealt out in
blocks that end where subtrees end, each task appends the leaves of a block to a tree of
its own, and the roots of the blocks are the appends of the next, far shorter, round.
"""

from __future__ import annotations

import hashlib
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blendwatch.llm.storage import stored
from blendwatch.session import ship_package

#: Nodes that are hashed into one.
RUN = 16
#: Columns whose values a leaf stands for, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_WITNESS = "array<struct<at:int,run:string>>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class Tree:
    """A tree of a given number of levels that takes its leaves from left to right."""

    def __init__(self, levels: int):
        self.open: list[list[str]] = [[] for _ in range(levels + 1)]
        self.runs: list[list[str]] = [[] for _ in range(levels)]

    def append(self, node: str, level: int = 0) -> None:
        """Add a node; a run that it fills up becomes a node of the next level."""
        self.open[level].append(node)
        if level < len(self.runs) and len(self.open[level]) == RUN:
            self.complete(level)

    def complete(self, level: int) -> None:
        run = "".join(self.open[level])
        self.open[level] = []
        self.runs[level].append(run)
        self.append(digest(run), level + 1)

    def close(self) -> str:
        """The root, once the last run of each level is completed as it is."""
        for level in range(len(self.runs)):
            if self.open[level]:
                self.complete(level)
        return self.open[-1][0]

    def witness(self, leaf: int) -> list[dict]:
        """From the leaf upwards: each run on its way to the root, and its place there."""
        out = []
        for runs in self.runs:
            out.append({"at": leaf % RUN, "run": runs[leaf // RUN]})
            leaf //= RUN
        return out


def grown(table: pa.Table, levels: int) -> tuple[pa.Table, Tree, str]:
    """The nodes of a block of up to so many levels by place, their tree, and its root."""
    table = table.sort_by("place")
    total = table.column("total")[0].as_py()
    tree = Tree(sum(total > RUN ** level for level in range(levels)))
    for node in table.column("node").to_pylist():
        tree.append(node)
    return table, tree, tree.close()


def siblings(witness: list[dict]) -> str:
    """All nodes beside the way to the root, from left to right and upwards."""
    size = 2 * hashlib.sha256().digest_size
    return "".join(x["run"][:x["at"] * size] + x["run"][(x["at"] + 1) * size:] for x in witness)


def fold(node: str, witness: list[dict]) -> str:
    """The root that ``node`` leads to from the place of ``witness``."""
    for x in witness:
        at = x["at"] * len(node)
        node = digest(x["run"][:at] + node + x["run"][at + len(node):])
    return node


def _block(levels: int) -> Column:
    return F.floor(F.col("place") / RUN ** levels).alias("block")


def block_witnesses(nodes: DataFrame, levels: int) -> DataFrame:
    """For each block of ``nodes`` (``tree``, ``place`` from 0, ``total`` nodes of the tree,
    ``node``): ``tree``, ``block``, ``root`` of the tree, and ``above``: the witness of the
    block's own root, empty where the tree has no other block."""

    size = RUN ** levels

    def close(table: pa.Table) -> pa.Table:
        table, _, top = grown(table, levels)
        first = table.select(["tree", "place", "total"]).slice(0, 1).to_pylist()[0]
        return pa.table({"tree": [first["tree"]], "block": [first["place"] // size], "blocks": [-(-first["total"] // size)], "top": [top]})

    tops = stored(nodes.select("tree", "place", "total", "node").groupBy("tree", _block(levels))
                  .applyInArrow(close, "tree long, block long, blocks long, top string"))
    none = F.array().cast(_WITNESS)
    several = tops.where("blocks > 1")
    if several.isEmpty():
        return tops.select("tree", "block", F.col("top").alias("root"), none.alias("above"))
    appended = several.select("tree", F.col("block").alias("place"), F.col("blocks").alias("total"), F.col("top").alias("node"))
    higher = node_witnesses(appended, levels).withColumnRenamed("place", "block")
    return tops.join(higher, ["tree", "block"], "left").select(
        "tree", "block", F.coalesce("root", "top").alias("root"), F.coalesce("witness", none).alias("above")
    )


def node_witnesses(nodes: DataFrame, levels: int) -> DataFrame:
    """``tree``, ``place``, ``root`` and the whole ``witness`` of every node."""

    def extend(table: pa.Table, block: pa.Table) -> pa.Table:
        table, tree, _ = grown(table, levels)
        above = block.column("above")[0].as_py()
        rows = [tree.witness(i) + above for i in range(len(table))]
        kind = pa.list_(pa.struct([("at", pa.int32()), ("run", pa.string())]))
        return pa.table({
            "tree": table.column("tree"), "place": table.column("place"),
            "root": pa.array(block.column("root").to_pylist() * len(table)), "witness": pa.array(rows, kind),
        })

    blocks = block_witnesses(nodes, levels)
    return nodes.groupBy("tree", _block(levels)).cogroup(blocks.groupBy("tree", "block")).applyInArrow(
        extend, f"tree long, place long, root string, witness {_WITNESS}"
    )


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows``, stored, with their ``position`` from 0 in this order over the whole table.

    Rows are dealt out by ranges of the order, so a frequent value spreads over many
    tasks, and numbered within each part. Only one count for each part meets in one place."""
    ranged = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    parts = ranged.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    position = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)
    return ranged.withColumn("_part", part).join(F.broadcast(parts), "_part").withColumn("position", position).drop("_at", "_part", "_before")


def leaf_hash(**replaced: str) -> Column:
    """The hash of a document. Each value stands with its length in bytes before it, so no
    two documents give the same bytes. ``replaced`` names columns to take instead."""

    def field(name: str) -> Column:
        value = F.col(replaced.get(name, name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, FIELDS)), 256)


def prove_documents(docs: DataFrame, copy_text: str = "text", levels: int = 3) -> DataFrame:
    """The manifest of ``docs`` and a test of each document's copy against it.

    Returns for every row ``doc_id``, ``leaf`` (its hash), ``subroot`` (of its source),
    ``root`` (of the dataset), ``proof_sha256`` (the hash of its proof: all sibling nodes on
    the way to the root), ``folded_root`` (where the proof leads from the document with the
    text in column ``copy_text``) and ``verified`` (whether that is the root).

    Leaves stand by ``doc_id`` within a source, null first, then by hash; sources stand by
    name, null first. Null values differ from empty ones. Repeated rows are leaves of
    their own. An empty table gives no rows. Columns besides those hashed don't matter.
    ``levels`` is how many levels of a tree one task builds; it does not change the result.
    """
    ship_package(docs.sparkSession)
    # Stored, as sorting reads its input twice and this has no texts.
    leaves = stored(docs.select("doc_id", "source", leaf_hash().alias("node"), leaf_hash(text=copy_text).alias("copy")))
    placed = numbered(leaves, "source", "doc_id", "node")
    sources = placed.groupBy(F.col("source").alias("of")).agg(F.min("position").alias("tree"), F.count("*").alias("total"))
    nodes = placed.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("position") - F.col("tree")).alias("place"), "total", "node", "copy", "doc_id"
    )
    blocks = stored(block_witnesses(nodes, levels))
    subroots = numbered(blocks.where("block = 0").select(F.col("tree").alias("of"), F.col("root").alias("node")), "of")
    count = subroots.agg(F.count("*").alias("total"))
    tops = node_witnesses(subroots.join(F.broadcast(count)).select(F.lit(0).cast("long").alias("tree"), F.col("position").alias("place"), "total", "node"), levels)
    tops = tops.select(F.col("place").alias("position"), F.col("root").alias("top"), "witness").join(subroots, "position")
    whole = blocks.join(tops, F.col("tree") == F.col("of")).select(
        "tree", "block", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("above", "witness").alias("above")
    )

    def prove(table: pa.Table, block: pa.Table) -> pa.Table:
        table, tree, _ = grown(table, levels)
        found = block.to_pylist()[0]
        above, beside = found["above"], siblings(found["above"])
        to_root = cache(lambda node: fold(node, above))  # most leaves of a block agree on its root
        proofs, folded = [], []
        for i, node in enumerate(table.column("copy").to_pylist()):
            witness = tree.witness(i)
            proofs.append(digest(siblings(witness) + beside))
            folded.append(to_root(fold(node, witness)))
        n = len(table)
        return pa.table({
            "doc_id": table.column("doc_id"), "leaf": table.column("node"), "subroot": [found["subroot"]] * n, "root": [found["root"]] * n,
            "proof_sha256": proofs, "folded_root": folded, "verified": [x == found["root"] for x in folded],
        })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return nodes.groupBy("tree", _block(levels)).cogroup(whole.groupBy("tree", "block")).applyInArrow(
        prove, f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    )
