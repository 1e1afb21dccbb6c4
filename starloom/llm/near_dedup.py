"""Near-duplicates by a chosen-path similarity join.

Documents are linked when the Jaccard similarity of their shingle sets reaches
a threshold.  Texts with equal sets form one class, and classes are joined:

1. A class has a minwise signature, the smallest hash of its set under each of
   ``SIGNATURE`` orders.  A tree sends each class down the branches named by a
   few chosen signature values, so that similar classes tend to meet in a node.
2. In every node the classes are compared with one of them.  That links most
   near-copies, and large groups of them need no more comparisons: a node whose
   classes are all connected has nothing left to find.
3. In the other nodes, small ones compare all classes not yet connected and
   return the few links that connect them; large ones branch again by further
   signature values.
4. Independent trees repeat this.  Two classes at the threshold share no branch
   at the root of any tree with a chance of 0.2 ** ROOT_BRANCHES.

The signatures only pick candidates.  Each link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from starloom.llm.hashing import mix
from starloom.llm.links import roots
from starloom.llm.merges import spread
from starloom.llm.tables import broadcast_if_few, join_groups, staged, text_or_empty
from starloom.llm.words import WordHashes, words_of

SIGNATURE = 64
#: Six trees with two branches each at the root.
ROOT_BRANCHES = 12
#: Nodes of more classes branch again: once, and every fourth node twice, which keeps pairs at the threshold and thins out the others.
NODE_SIZE = 2000
#: Nodes of more classes draw the class that all are compared with at random, so that a large group meets a different one in each of its nodes.
ONE_PIVOT = 500
#: Candidates agree in this share of the signature less than the threshold at least: five standard deviations.
MARGIN = 0.25
#: Rows of small nodes compared in one go.
ROWS_AT_ONCE = 4000

_ORDERS = np.random.default_rng(11).integers(1, np.iinfo(np.uint64).max, (SIGNATURE, 1), np.uint64) | np.uint64(1)
_JOIN = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; of a shorter text, of all its words as one run."""
    words = hashes.of(words_of(text))
    if not len(words):
        return words
    size = min(size, len(words))
    run = words[: len(words) - size + 1].copy()
    for i in range(1, size):
        run = mix(run * _JOIN + words[i : len(words) - size + 1 + i])
    return np.unique(mix(run + np.uint64(size)))


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, node`` (names the set; NULL if it is empty) and ``signature``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            counts, nodes, signatures = [], [], []
            for text in batch.column("bytes").to_pylist():
                found = shingles(text, size, hashes)
                counts.append(len(found))
                nodes.append(int(found.sum(dtype=np.uint64).view(np.int64)) if len(found) else None)
                smallest = np.full(SIGNATURE, np.iinfo(np.uint64).max)
                for i in range(0, len(found), 4096):
                    smallest = np.minimum(smallest, (found[i : i + 4096] * _ORDERS).min(axis=1))
                signatures.append((smallest >> np.uint64(32)).astype("<u4").tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array(counts, pa.int64()),
                    pa.array(nodes, pa.int64()),
                    pa.array(signatures, pa.binary()),
                ],
                ["doc_id", "text_hash", "n_shingles", "node", "signature"],
            )

    return docs.withColumn("text_hash", F.xxhash64("bytes")).mapInArrow(
        sign, "doc_id long, text_hash long, n_shingles long, node long, signature binary"
    )


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for text in batch.column("bytes").to_pylist():
                found = shingles(text, size, hashes)
                if len(found):
                    node = found.sum(dtype=np.uint64).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([found.view(np.int64)])], ["node", "shingles"])

    return docs.mapInArrow(collect, "node long, shingles array<long>")


def _value(position: Column) -> Column:
    return F.substring("signature", position * 4 + 1, F.lit(4))


def _sets_of(nodes: DataFrame, classes: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """``node, shingles`` of the given classes, from one text of each."""
    heads = staged(nodes.distinct().join(classes, "node").select(F.col("head.doc")).distinct(), "near_dedup")
    chosen = docs.join(broadcast_if_few(heads), "doc", "left_semi")
    return staged(_full_sets(chosen, size).dropDuplicates(["node"]), "near_dedup")


def _confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    pairs = staged(pairs, "near_dedup")
    sets = _sets_of(pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))), classes, docs, size)
    side = lambda x: sets.select(F.col("node").alias(x), F.col("shingles").alias(f"set_{x}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - both
    return staged(pairs.join(side("a"), "a").join(side("b"), "b").where(100 * both >= percent * union).select("a", "b"), "near_dedup")


def _in_nodes(rows: DataFrame, total: int) -> GroupedData:
    """``rows`` in groups of whole nodes with about ``ROWS_AT_ONCE`` rows each."""
    return rows.groupBy(F.pmod(F.xxhash64("path"), F.lit(max(1, total // ROWS_AT_ONCE))).alias("part"))


def _nodes(part: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The rows of each node."""
    part = part.sort_values("path", kind="stable")
    paths = part["path"].to_numpy()
    edges = np.flatnonzero(np.diff(paths, prepend=~paths[0], append=~paths[-1]))
    return (part.iloc[start:stop] for start, stop in zip(edges[:-1], edges[1:], strict=True))


def _with_candidates(least: int):
    """Classes of a node that agree with a differently labelled one in at least ``least`` signature values."""

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        found = [part.iloc[:0]]
        for node in _nodes(part):
            signatures = np.frombuffer(b"".join(node["signature"]), "<u4").reshape(-1, SIGNATURE)
            labels, partner = node["label"].to_numpy(), np.zeros(len(node), bool)
            for i in range(len(node) - 1):
                other = np.flatnonzero(labels[i + 1 :] != labels[i]) + i + 1
                other = other[(signatures[other] == signatures[i]).sum(axis=1) >= least]
                partner[other] = True
                partner[i] |= len(other) > 0
            found.append(node[partner])
        return pd.concat(found)[["path", "node", "label"]]

    return compare


def _spanning_links(percent: int):
    """Links between the classes of a node, as many as it takes to connect what is similar and not yet connected.

    An index from shingles to classes gives each class its overlap with all
    others at once, so every pair is judged on its full sets and few are returned.
    """

    def link(part: pd.DataFrame) -> pd.DataFrame:
        found = []
        for node in _nodes(part):
            names, groups, sets = node["node"].to_numpy(), node["label"].to_numpy().copy(), node["shingles"].tolist()
            sizes = np.array([*map(len, sets)])
            starts = np.cumsum(sizes) - sizes
            _, codes, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(codes, kind="stable")]
            first = np.cumsum(holders) - holders
            for i in range(len(sets) - 1):
                if (groups[i + 1 :] == groups[i]).all():
                    continue
                mine = codes[starts[i] : starts[i] + sizes[i]]
                both = np.bincount(owner[spread(first[mine], holders[mine])], minlength=len(sets))
                similar = 100 * both >= percent * (sizes + sizes[i] - both)
                for j in np.flatnonzero(similar[i + 1 :]) + i + 1:
                    if groups[i] != groups[j]:
                        found.append((min(names[i], names[j]), max(names[i], names[j])))
                        groups[groups == groups[j]] = groups[i]
        return pd.DataFrame(np.array(found, np.int64).reshape(-1, 2), columns=["a", "b"])

    return link


def _members(rows: DataFrame) -> DataFrame:
    """Rows ``node, path`` of nodes with several classes, with ``size`` and the class that all are compared with as ``pivot``."""
    rows = staged(rows, "near_dedup")
    size = F.count(F.lit(1))
    pivot = F.when(size > ONE_PIVOT, F.min_by("node", F.xxhash64("node", "path"))).otherwise(F.min("node"))
    sizes = staged(rows.groupBy("path").agg(size.alias("size"), pivot.alias("pivot")).where("size > 1"), "near_dedup")
    return staged(join_groups(rows, sizes, "path", "size", rows.count()), "near_dedup")


def _unsettled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members, with their labels, of nodes whose classes aren't all connected."""
    labelled = members.join(labels, "node", "left").withColumn("label", F.coalesce("root", "node")).drop("root")
    open_nodes = labelled.groupBy("path").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count(F.lit(1)).alias("size"))
    open_nodes = staged(open_nodes.where("low != high").select("path", "size"), "near_dedup")
    return staged(join_groups(labelled.drop("size", "pivot"), open_nodes, "path", "size", members.count()), "near_dedup")


def _decisions(docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id`` and ``stays``, which marks one text of each group, also where ids are NULL or shared."""
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), text_or_empty(text).cast("binary").alias("bytes"))
    signed = staged(_sets(rows, size), "near_dedup")
    order = F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc")
    place = F.struct(order, "text_hash")
    classes = staged(
        signed.where("node is not null").groupBy("node").agg(F.min(place).alias("head"), F.min("signature").alias("signature")), "near_dedup"
    )
    by_id = rows.select(order, "bytes")
    least = int(SIGNATURE * (percent / 100 - MARGIN))

    branches = F.explode(F.sequence(F.lit(0), F.lit(ROOT_BRANCHES - 1)))
    members = _members(classes.select("node", "signature", branches.alias("at")).select("node", F.xxhash64("at", _value(F.col("at"))).alias("path")))
    stars = members.where("node != pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    sign = lambda x: classes.select(F.col("node").alias(x), F.col("signature").alias(f"sign_{x}"))
    same = sum((F.substring("sign_a", 4 * i + 1, 4) == F.substring("sign_b", 4 * i + 1, 4)).cast("int") for i in range(SIGNATURE))
    pairs = stars.join(sign("b"), "b").join(sign("a"), "a").where(same >= least).select("a", "b")
    links = _confirmed(pairs, classes, by_id, size, percent)
    labels = roots(links)

    likely = []
    members = _unsettled(members, labels)
    while True:
        small = members.where(F.col("size") <= NODE_SIZE).join(classes.select("node", "signature"), "node")
        grouped = _in_nodes(small.select("path", "node", "label", "signature"), members.count())
        likely.append(staged(grouped.applyInPandas(_with_candidates(least), "path long, node long, label long"), "near_dedup"))
        large = members.where(F.col("size") > NODE_SIZE)
        if large.isEmpty():
            break
        position = F.pmod(F.xxhash64("path", "at"), F.lit(SIGNATURE)).cast("int")
        branched = large.join(classes.select("node", "signature"), "node").select(
            "node", "signature", "path", F.explode(F.sequence(F.lit(1), F.when(F.pmod("path", F.lit(4)) == 0, 2).otherwise(1))).alias("at")
        )
        children = branched.select("node", F.xxhash64("path", "at", _value(position)).alias("path"))
        members = _unsettled(_members(children), labels)
    found = likely[0]
    for x in likely[1:]:
        found = found.unionByName(x)
    sets = _sets_of(found.select("node"), classes, by_id, size)
    more = _in_nodes(found.join(sets, "node").select("path", "node", "label", "shingles"), found.count())
    links = links.unionByName(staged(more.applyInPandas(_spanning_links(percent), "a long, b long"), "near_dedup"))

    labelled = classes.join(roots(links), "node", "left").select("node", "head", F.coalesce("root", "node").alias("root"))
    smallest = staged(labelled.groupBy("root").agg(F.min("head").alias("component")), "near_dedup")
    found = staged(labelled.join(smallest, "root").select("node", "component"), "near_dedup")
    copies = staged(signed.groupBy("node").agg(F.count(F.lit(1)).alias("copies")).join(found, "node"), "near_dedup")
    joined = join_groups(signed.drop("signature").where("node is not null"), copies, "node", "copies", signed.count())
    component = F.when(F.col("component.doc") < 2**63 - 1, F.col("component.doc"))
    return joined.select(
        "doc_id", "text_hash", "n_shingles", component.alias("component_id"), (place == F.col("component")).alias("stays")
    ).unionByName(
        signed.where("node is null").select("doc_id", "text_hash", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("stays"))
    )


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when 100 * intersection >= ``percent`` * union of
    their sets of ``size``-word shingles.  ``component_id`` is the smallest
    ``doc_id`` that links lead to, and that document is the one kept.  Texts
    without words are linked with nothing, and texts shorter than a shingle
    count as one shingle.  Repeated rows share their decision.  Documents with
    a NULL id take the component of the texts they are linked with; without
    such a partner, ``component_id`` is NULL and they are kept.  An empty table
    gives an empty result; other columns are not read.
    """
    found = _decisions(docs, key, text, size, percent).select("doc_id", "n_shingles", "component_id")
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group that :func:`similar_documents` links, all columns unchanged.

    The one with the smallest id stays; NULL ids come last.  Texts that share an
    id, or have none, are told apart by their content.  Rows equal in both are
    kept or dropped together.
    """
    decided = _decisions(docs, key, text, size, percent)
    dropped = staged(decided.where(~F.col("stays")).select("doc_id", "text_hash").distinct(), "near_dedup")
    same = docs[key].cast("long").eqNullSafe(dropped["doc_id"]) & (F.xxhash64(text_or_empty(docs[text]).cast("binary")) == dropped["text_hash"])
    return docs.join(broadcast_if_few(dropped), same, "left_anti")
