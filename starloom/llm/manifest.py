"""A Merkle manifest of a dataset, and proofs that rows still belong to it.

Every row is a leaf.  The leaves of a source, ordered by key, form a tree in
which up to ``FAN_OUT`` neighbours share a parent; the roots of all sources, in
order, form one more tree, whose root stands for the dataset.

A proof holds the siblings of a leaf and of all nodes above it.  Proofs of many
leaves share most of these, so leaves are proved in blocks that span whole
subtrees: a block lists the nodes that its leaves need and can't derive
themselves, fetches each of them once, derives all others, and spells out the
proof of each leaf from these.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tables import broadcast_if_few, staged

FAN_OUT = 16
#: Leaves per block: a subtree of three levels.
BLOCK = FAN_OUT**3
#: Number of the tree over all sources; those of the sources count from 0.
TOP = -1
NODE = "tree long, level int, place long, digest string"


def leaf_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row: per column ``-`` for NULL, else its length in bytes, a colon and its value."""
    value = lambda x: F.col(x).cast("string")
    parts = [F.coalesce(F.concat(F.octet_length(value(x)).cast("string"), F.lit(":"), value(x)), F.lit("-")) for x in columns]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _numbered(rows: DataFrame, group: str | None, order: Sequence[str], name: str, size: str) -> DataFrame:
    """``rows`` with their place in ``order`` within each group, and the group's size.

    Rows are sorted into ranges, so a group of any size is spread over many
    tasks; only counts per range and group are added up across them.
    """
    keys = [group] if group else []
    by = [F.col(x).asc_nulls_first() for x in [*keys, *order]]
    laid = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_row", F.monotonically_increasing_id())
    laid = staged(laid, "manifest").withColumn("_part", F.shiftright("_row", 33))
    runs = laid.groupBy("_part", *keys).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    all_of = Window.partitionBy(*keys)
    before = F.sum("_rows").over(all_of.orderBy("_part")) - F.col("_rows")
    runs = runs.select("_part", *[F.col(x).alias("_group") for x in keys], (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(all_of).alias(size))
    runs = broadcast_if_few(staged(runs, "manifest"))
    same = laid["_part"] == runs["_part"]
    if group:
        same &= laid[group].eqNullSafe(runs["_group"])
    return laid.join(runs, same).select(*rows.columns, (F.col("_row") + F.col("_shift")).alias(name), size)


@dataclass
class Manifest:
    """Stored leaves (``doc_id, source, tree, place, leaves, digest``), all nodes, and what lies on top."""

    leaves: DataFrame
    nodes: DataFrame  # tree, level, place, digest
    trees: int
    root: str | None


def _trees(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the trees over ``leaves`` (``tree, place, digest, size``), roots included, one table each."""
    levels = [leaves.select("tree", "place", "digest", "size")]
    while levels[-1].where("size > 1").limit(1).count():
        runs = levels[-1].where("size > 1").groupBy("tree", F.floor(F.col("place") / FAN_OUT).alias("place"))
        joint = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(F.col("place").alias("at"), "digest"))), lambda x: x["digest"]), "")
        size = F.ceil(F.max("size") / FAN_OUT).alias("size")
        levels.append(staged(runs.agg(F.sha2(joint.cast("binary"), 256).alias("digest"), size), "manifest"))
    return levels


def _joined(levels: list[DataFrame]) -> DataFrame:
    """The levels as one table of nodes."""
    parts = [x.select("tree", F.lit(i).alias("level"), "place", "digest") for i, x in enumerate(levels)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def build(docs: DataFrame, columns: Sequence[str], key: str = "doc_id", group: str = "source") -> Manifest:
    """Store the manifest of ``docs`` over ``columns``.

    Leaves lie in the order of ``key``, rows with equal keys in that of their
    digests; NULL keys and sources come first.  Repeated rows are leaves of
    their own.  An empty table has no root.
    """
    rows = staged(docs.select(F.col(key).alias("doc_id"), F.col(group).alias("source"), leaf_digest(columns).alias("digest")), "manifest")
    leaves = _numbered(rows, "source", ["doc_id", "digest"], "place", "size")
    sources = _numbered(leaves.groupBy("source").agg(F.max("size").alias("leaves")), None, ["source"], "tree", "trees")
    sources = staged(sources, "manifest")
    names = broadcast_if_few(sources.select(F.col("source").alias("_source"), "tree", "trees"))
    leaves = staged(leaves.join(names, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "manifest")
    levels = _trees(leaves)
    roots = levels[0].where("size = 1")
    for level in levels[1:]:
        roots = roots.unionByName(level.where("size = 1").select(*roots.columns))
    top = roots.join(broadcast_if_few(sources.select("tree", "trees")), "tree")
    top = _trees(staged(top.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), "digest", F.col("trees").alias("size")), "manifest"))
    root = top[-1].where("size = 1").first()
    return Manifest(leaves, _joined(levels).unionByName(_joined(top)), sources.count(), root and root["digest"])


def missing(places: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Nodes (level and place) that the proofs of the leaves at ``places`` need and the leaves can't derive."""
    out, level, known = [], 0, np.unique(places)
    while size > 1:
        parents = np.unique(known // FAN_OUT)
        needed = (parents[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
        out += [(level, x) for x in np.setdiff1d(needed[needed < size], known, assume_unique=True).tolist()]
        known, level, size = parents, level + 1, -(-size // FAN_OUT)
    return out


class _Subtree:
    """Nodes of one tree known to a block, and from these the siblings above any of its leaves."""

    def __init__(self, leaves: dict[int, str], fetched: dict[tuple[int, int], str], size: int) -> None:
        self.levels, self.sizes = [leaves], [size]
        while size > 1:
            level, known = len(self.levels) - 1, self.levels[-1]
            parents = {x // FAN_OUT for x in known}
            known.update({place: x for (at, place), x in fetched.items() if at == level})
            size = -(-size // FAN_OUT)
            self.levels.append({x: sha256("".join(self.run(level, x)).encode()).hexdigest() for x in parents})
            self.sizes.append(size)
        self.memory: dict[tuple[int, int], list[tuple[str, str]]] = {}

    def run(self, level: int, parent: int) -> list[str]:
        first = parent * FAN_OUT
        return [self.levels[level][x] for x in range(first, min(first + FAN_OUT, self.sizes[level]))]

    @property
    def root(self) -> str:
        return self.levels[-1][0]

    def siblings(self, place: int, level: int = 0) -> list[tuple[str, str]]:
        """What stands before and after the node and each one above it, level by level."""
        if level == len(self.levels) - 1:
            return []
        found = self.memory.get((level, place))
        if found is None:
            run, at = self.run(level, place // FAN_OUT), place % FAN_OUT
            found = [("".join(run[:at]), "".join(run[at + 1 :])), *self.siblings(place // FAN_OUT, level + 1)]
            if level:
                self.memory[level, place] = found
        return found


def fold(digest: str, siblings: list[tuple[str, str]]) -> str:
    """The root that a leaf and its proof lead to."""
    for before, after in siblings:
        digest = sha256(f"{before}{digest}{after}".encode()).hexdigest()
    return digest


def _requests(blocks: DataFrame, trees: int) -> DataFrame:
    """Which nodes each block has to fetch: ``block_tree, block, tree, level, place``."""

    @F.arrow_udf("array<struct<tree long, level int, place long>>")
    def wanted(tree: pa.Array, size: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for t, n, at in zip(tree.to_pylist(), size.to_pylist(), places.to_pylist(), strict=True):
            own = [{"tree": t, "level": level, "place": x} for level, x in missing(np.array(at), n)]
            out.append(own + [{"tree": TOP, "level": level, "place": x} for level, x in missing(np.array([t]), trees)])
        return pa.array(out, pa.list_(pa.struct([("tree", pa.int64()), ("level", pa.int32()), ("place", pa.int64())])))

    places = F.transform("leaves", lambda x: x["place"])
    return blocks.select(F.col("tree").alias("block_tree"), "block", F.explode(wanted("tree", "size", places)).alias("node")).select("block_tree", "block", "node.*")


def _fetched(blocks: DataFrame, manifest: Manifest) -> DataFrame:
    """``blocks`` with the digests of the nodes they lack.

    Nodes near the top are wanted by many blocks and are broadcast; each node
    further down belongs to one block.
    """
    wanted = staged(_requests(blocks, manifest.trees), "manifest")
    high = (F.col("tree") == TOP) | (F.col("level") >= 3)
    top = broadcast_if_few(staged(manifest.nodes.where(high), "manifest"))
    at = ["tree", "level", "place"]
    found = wanted.where(high).join(top, at).unionByName(wanted.where(~high).join(manifest.nodes.where(~high), at))
    found = found.groupBy("block_tree", "block").agg(F.collect_list(F.struct(*at, "digest")).alias("fetched")).withColumnRenamed("block_tree", "tree")
    return blocks.join(found, ["tree", "block"], "left")


def verify(manifest: Manifest, docs: DataFrame, columns: Sequence[str], key: str = "doc_id") -> DataFrame:
    """Prove that rows are still those of the manifest, all of them or any part.

    One row per row of ``docs``: ``doc_id``, its stored ``leaf``, ``subroot``
    and ``root``, ``proof`` (the digests of all siblings, level by level, end to
    end), ``folded_root`` (what the row as it is now and the proof lead to) and
    ``verified``.  Rows with equal keys are matched in the order of their
    digests.  Rows whose key the manifest lacks are not verified and have no
    proof.  NULL keys match each other.
    """
    nth = F.row_number().over(Window.partitionBy("doc_id").orderBy("digest")).alias("copy")
    now = docs.select(F.col(key).alias("doc_id"), leaf_digest(columns).alias("digest")).select("doc_id", F.col("digest").alias("claim"), nth)
    stored = manifest.leaves.select("*", nth)
    same = now["doc_id"].eqNullSafe(stored["doc_id"]) & (now["copy"] == stored["copy"])
    claims = staged(now.join(stored, same, "left").select(now["doc_id"], "claim", "tree", "size", "place", "digest"), "manifest")
    leaf = F.struct("place", "doc_id", "digest", "claim")
    blocks = claims.where("tree IS NOT NULL").groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
    blocks = staged(blocks.agg(F.max("size").alias("size"), F.collect_list(leaf).alias("leaves")), "manifest")
    trees, root = manifest.trees, manifest.root
    id_type = claims.schema["doc_id"].dataType.simpleString()

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                tree, size, leaves, fetched = (batch.column(x)[i] for x in ("tree", "size", "leaves", "fetched"))
                tree, rows, nodes = tree.as_py(), pa.array(leaves.values), fetched.as_py() or []
                given = lambda t, nodes=nodes: {(x["level"], x["place"]): x["digest"] for x in nodes if x["tree"] == t}
                places, digests, claims = (rows.field(x).to_pylist() for x in ("place", "digest", "claim"))
                own = _Subtree(dict(zip(places, digests, strict=True)), given(tree), size.as_py())
                above = _Subtree({tree: own.root}, given(TOP), trees).siblings(tree)
                proofs = [own.siblings(x) + above for x in places]
                folded = [fold(x, proof) for x, proof in zip(claims, proofs, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [rows.field("doc_id"), rows.field("digest"), pa.array([own.root] * len(rows)), pa.array(["".join(a + b for a, b in x) for x in proofs]), pa.array(folded)],
                    ["doc_id", "leaf", "subroot", "proof", "folded_root"],
                )

    proved = _fetched(blocks, manifest).select("tree", "size", "leaves", "fetched")
    proved = proved.mapInArrow(prove, f"doc_id {id_type}, leaf string, subroot string, proof string, folded_root string")
    strange = claims.where("tree IS NULL").select("doc_id", *[F.lit(None).cast("string").alias(x) for x in ("leaf", "subroot", "proof", "folded_root")])
    found = proved.unionByName(strange).withColumn("root", F.lit(root).cast("string"))
    return found.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
