"""Mixing sources to target weights within a token budget.

Sources form a tree, for example domain, language, source.  The budget flows
down the tree by the children's weights.  No branch gets more than it can
supply, so what a small branch can't use goes to its siblings first, and only
what all of them can't use reaches the branches above.  A leaf supplies each
document at most ``epochs`` times.  Within an epoch its documents are ordered
by a seeded hash, and the leaf takes the prefix that fills its budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tables import staged, text_or_empty

#: Slices of the hashed order whose tokens are summed before single documents are looked at.
SLICES = 4096


def word_count(text: str) -> Column:
    """Number of words of a text, at least one."""
    trimmed = F.btrim(text_or_empty(text), F.lit(" \t\n\x0b\x0c\r"))
    return F.size(F.split(trimmed, r"[\x20\x09-\x0D]+")).cast("long")


def share_budget(supply: dict[tuple, float], weights: dict[tuple, float], budget: float) -> dict[tuple, float]:
    """Budget of each leaf.  ``weights`` is by path from the root; a path not named weighs 1."""
    out: dict[tuple, float] = {}

    def pour(path: tuple, leaves: list[tuple], amount: float) -> None:
        if leaves == [path]:
            out[path] = amount
            return
        children: dict[tuple, list[tuple]] = {}
        for leaf in leaves:
            children.setdefault(leaf[: len(path) + 1], []).append(leaf)
        room = {x: sum(supply[leaf] for leaf in below) for x, below in children.items()}
        given = dict.fromkeys(children, 0.0)
        thirsty = {x for x in children if weights.get(x, 1.0) > 0}
        while thirsty and amount > 1e-9 * budget:
            unit = amount / sum(weights.get(x, 1.0) for x in thirsty)
            full = {x for x in thirsty if given[x] + unit * weights.get(x, 1.0) >= room[x]}
            for x in full or thirsty:
                more = room[x] - given[x] if full else unit * weights.get(x, 1.0)
                given[x] += more
                amount -= more
            thirsty = thirsty - full if full else set()
        for x, below in children.items():
            pour(x, below, given[x])

    if supply:
        pour((), [*supply], min(budget, sum(supply.values())))
    return out


def mix(
    docs: DataFrame,
    levels: list[Column],
    weights: dict[tuple, float],
    budget: float = 1.0,
    epochs: int = 2,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The chosen documents with all their columns; one taken in several epochs appears as often.

    ``levels`` names the tree from the root down, ``weights`` its branches by
    tuples of level values as strings.  ``budget`` is a multiple of the words in
    ``docs``.  NULL level values form a branch of their own, named None.  Empty
    and NULL texts count as one word.  Repeated rows share their place in the
    order and are taken or left together.  The document that crosses a leaf's
    budget is taken.  An empty table stays empty.
    """
    spark = docs.sparkSession
    leaf = F.xxhash64(*(F.coalesce(F.concat(F.lit("="), x.cast("string")), F.lit("")) for x in levels))
    name = F.xxhash64(F.col(key), F.col(text))
    # Every epoch has an order of its own; only the last one of a leaf is cut, so that one counts.
    order = lambda name, epoch: F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, name), 1)
    names = [f"level_{i}" for i in range(len(levels))]
    rows = staged(
        docs.select(*(x.cast("string").alias(n) for x, n in zip(levels, names, strict=True)), leaf.alias("leaf"), name.alias("name"), word_count(text).alias("words")),
        "mixing",
    )
    # One row per leaf of the tree: the values of ``levels`` that occur.
    leaves = rows.groupBy("leaf", *names).agg(F.sum("words").alias("words")).collect()
    supply = {tuple(r[n] for n in names): float(r.words * epochs) for r in leaves}
    total = sum(r.words for r in leaves)
    given = share_budget(supply, weights, budget * total)
    plan = []
    for r in leaves:
        amount = given[tuple(r[n] for n in names)]
        whole = min(epochs, int((amount + 1e-6 * r.words) // r.words))
        plan.append((r.leaf, whole, 0.0 if whole == epochs else max(0.0, amount - whole * r.words)))
    plan = F.broadcast(spark.createDataFrame(plan, "leaf long, whole int, rest double"))

    # The last document of each prefix: find its slice of the order first, then the document.
    per_slice = Window.partitionBy("leaf").orderBy("slice")
    width = (1 << 63) // SLICES
    sliced = rows.join(plan.select("leaf", "whole"), "leaf").select("leaf", order(F.col("name"), F.col("whole")).alias("order"), "words")
    sliced = sliced.withColumn("slice", F.expr(f"order div {width}"))
    sums = sliced.groupBy("leaf", "slice").agg(F.sum("words").alias("inside"))
    sums = sums.withColumn("before", F.sum("inside").over(per_slice) - F.col("inside"))
    last = staged(sums.join(plan, "leaf").where("before < rest and before + inside >= rest").select("leaf", "slice", "before", "rest"), "mixing")
    running = F.sum("words").over(Window.partitionBy("leaf").orderBy("order")) - F.col("words")
    ends = sliced.join(F.broadcast(last), ["leaf", "slice"]).withColumn("before", F.col("before") + running)
    ends = staged(ends.where("before < rest").groupBy("leaf").agg(F.max("order").alias("end")), "mixing")
    plan = plan.join(F.broadcast(ends), "leaf", "left").select("leaf", F.struct("whole", "end").alias("share"))
    # The document travels as one column, so its names can't clash with those used here.
    chosen = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), leaf.alias("leaf"), name.alias("name")).join(F.broadcast(plan), "leaf")
    whole, end = F.col("share.whole"), F.col("share.end")
    times = whole + F.when(order(F.col("name"), whole) <= end, 1).otherwise(0)
    return chosen.select("doc", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select("doc.*")
