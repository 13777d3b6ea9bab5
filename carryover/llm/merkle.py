"""A manifest of a dataset as one hash, with a proof for every row.

Each row is a leaf: the SHA-256 of its fields. The leaves of a source, in
order of their ids, are hashed three by three until one digest is left; the
digests of all sources are hashed in the same way. Whoever knows the last one,
the root, can check a single row with the digests beside its way up.

Nodes are stored as a table. To prove rows, each run of leaves works out which
nodes it cannot derive from its own ones, once for all rows together. Those few
are joined to it; everything between them and the leaves is derived in the run
and shared by its proofs.

Nulls in any field have a mark of their own, so that they differ from empty
texts. Rows without a source form a source that comes first; rows without an id
come first in theirs. Rows with one id follow each other by their leaves, and
each has its own proof. An empty table has no rows and no root.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.llm.staging import staged
from carryover.operators.delivery import number_rows

FAN = 3
LEVELS = 7  # a run holds FAN**LEVELS leaves, or that many nodes of a level further up
TOP = -1  # the tree above all sources
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "tree long, level int, place long, digest string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(**changed: Column) -> Column:
    """Hash of a row's fields, each as its length in bytes and its text; ``changed`` fields take other values."""
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def widths(leaves: int) -> list[int]:
    """Nodes in each level of a tree, from its leaves to its root."""
    out = [leaves]
    while out[-1] > 1:
        out.append(-(-out[-1] // FAN))
    return out


def missing_nodes(known: np.ndarray, leaves: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per level, the nodes beside the ways up from ``known`` leaves that these cannot derive."""
    for level, width in enumerate(widths(leaves)[:-1]):
        parents = np.unique(known // FAN)
        beside = (parents[:, None] * FAN + np.arange(FAN)).ravel()
        yield level, np.setdiff1d(beside[beside < width], known, assume_unique=True)
        known = parents


def _subtrees(levels: int):
    def subtrees(rows: pd.DataFrame) -> pd.DataFrame:
        """The next ``levels`` above nodes of one level; the nodes come in runs that are complete or end their tree."""
        found = [pd.DataFrame({"tree": [], "level": [], "place": [], "digest": []})]
        rows = rows.sort_values(["tree", "place"])
        for (tree, level, leaves), part in rows.groupby(["tree", "level", "leaves"]):
            width = widths(leaves)
            places, digests = part["place"].to_numpy(), part["digest"].tolist()
            for above in range(level + 1, min(level + levels, len(width) - 1) + 1):
                starts = np.flatnonzero(np.append(True, places[1:] // FAN != places[:-1] // FAN))
                ends = np.append(starts[1:], len(places))
                places = places[starts] // FAN
                digests = [digest("".join(digests[a:b])) for a, b in zip(starts, ends)]
                found.append(pd.DataFrame({"tree": tree, "level": above, "place": places, "digest": digests}))
        return pd.concat(found[1:] or found)

    return subtrees


def grow(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """All nodes of the trees over ``leaves(tree, place, digest, leaves, first)``.

    ``leaves`` is the size of a row's tree, ``first`` a number from which its
    leaves are counted through all trees, so that small trees share a task.
    Each pass adds ``levels`` levels, and leaves one node of each run to the next.
    """
    run = FAN**levels
    sizes = leaves.select("tree", "leaves", "first").where("place = 0")
    rows, level, found = leaves.withColumn("level", F.lit(0)), 0, [leaves.select("tree", F.lit(0).alias("level"), "place", "digest")]
    most = leaves.agg(F.max("leaves")).first()[0] or 0
    while level < len(widths(most)) - 1:
        start = F.col("first") + (F.col("place") - F.col("place") % run) * FAN**level
        above = rows.select("tree", "level", "place", "digest", "leaves", F.floor(start / (run * FAN**level)).alias("home"))
        above = staged(above.groupBy("home").applyInPandas(_subtrees(levels), NODE))
        found.append(above)
        level += levels
        rows = above.where(F.col("level") == level).join(sizes.where(F.col("leaves") > FAN**level), "tree")
    nodes = found[0]
    for above in found[1:]:
        nodes = nodes.union(above)
    return nodes


def _wanted(rows: pd.DataFrame) -> pd.DataFrame:
    """Nodes that a run of leaves needs from outside: beside its ways up in each source's tree, and in the one above."""
    found, sources = [], rows["sources"].iloc[0]
    for (tree, leaves), part in rows.groupby(["tree", "leaves"]):
        found += [(tree, *x) for x in missing_nodes(np.unique(part["place"]), leaves)]
    found += [(TOP, *x) for x in missing_nodes(np.unique(rows["tree"]), sources)]
    wanted = [pd.DataFrame({"run": rows["run"].iloc[0], "tree": t, "level": level, "place": x}) for t, level, x in found if len(x)]
    return pd.concat(wanted) if wanted else pd.DataFrame({"run": [], "tree": [], "level": [], "place": []})


class Proofs:
    """The part of the tree that a run of leaves can see: its own nodes and those fetched for it."""

    def __init__(self, rows: pd.DataFrame, fetched: pd.DataFrame):
        self.sources = int(rows["sources"].iloc[0])
        self.width = {int(t): widths(int(n)) for t, n in zip(rows["tree"], rows["leaves"])} | {TOP: widths(self.sources)}
        self.node = {(t, level, p): d for t, level, p, d in zip(*(fetched[c].tolist() for c in ("tree", "level", "place", "digest")))}
        self.node |= {(t, 0, p): d for t, p, d in zip(rows["tree"].tolist(), rows["place"].tolist(), rows["leaf"].tolist())}
        for tree in [*self.width.keys() - {TOP}, TOP]:
            self._derive(tree, set(rows["place"][rows["tree"] == tree]) if tree != TOP else self.width.keys() - {TOP})
        self.root = self.node[TOP, len(self.width[TOP]) - 1, 0]
        self.ways: dict[tuple[int, int, int], tuple[str, list]] = {}

    def _derive(self, tree: int, known: set[int]) -> None:
        width = self.width[tree]
        for level, size in enumerate(width[:-1]):
            known = {p // FAN for p in known}
            for p in known:
                self.node[tree, level + 1, p] = digest("".join(self.node[tree, level, i] for i in range(p * FAN, min(p * FAN + FAN, size))))
        if tree != TOP:
            self.node[TOP, 0, tree] = self.subroot(tree)

    def subroot(self, tree: int) -> str:
        return self.node[tree, len(self.width[tree]) - 1, 0]

    def way(self, tree: int, level: int, place: int) -> tuple[str, list]:
        """All digests beside the way from a node to the root as one text, and per step what stands before and after."""
        if level == len(self.width[tree]) - 1:
            return self.way(TOP, 0, tree) if tree != TOP else ("", [])
        if (tree, level, place) not in self.ways:
            start = place - place % FAN
            before = "".join(self.node[tree, level, i] for i in range(start, place))
            after = "".join(self.node[tree, level, i] for i in range(place + 1, min(start + FAN, self.width[tree][level])))
            text, steps = self.way(tree, level + 1, place // FAN)
            self.ways[tree, level, place] = before + after + text, [(before, after), *steps]
        return self.ways[tree, level, place]


def fold(leaf: str, steps: list[tuple[str, str]]) -> str:
    """The root that follows from a leaf and the digests beside its way up."""
    for before, after in steps:
        leaf = digest(before + leaf + after)
    return leaf


def _prove(rows: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
    seen = Proofs(rows, fetched)
    ways = [seen.way(t, 0, p) for t, p in zip(rows["tree"].tolist(), rows["place"].tolist())]
    return pd.DataFrame({
        "doc_id": rows["doc_id"],
        "leaf": rows["leaf"],
        "subroot": [seen.subroot(t) for t in rows["tree"].tolist()],
        "root": rows["root"],
        "proof_sha256": [digest(text) for text, _ in ways],
        "folded_root": [fold(claim, steps) for claim, (_, steps) in zip(rows["claim"].tolist(), ways)],
    })


def placed_leaves(docs: DataFrame, claim: Column, run: int) -> DataFrame:
    """Every row's leaf with its tree (the number of its source), its place in it, and the tree's size."""
    leaves = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", leaf().alias("leaf"), claim.alias("claim"))
    order = [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf")]
    leaves = staged(number_rows(leaves, *order).withColumn("run", F.floor(F.col("idx") / run)))
    # joined by run and source, so that a source with very many rows spreads over its runs
    parts = leaves.groupBy("run", "source").agg(F.min("idx").alias("first"), F.count("*").alias("n"))
    trees = parts.groupBy("source").agg(F.min("first").alias("first"), F.sum("n").alias("leaves"))
    trees = number_rows(trees, F.col("first"), out="tree").withColumnRenamed("source", "name")
    parts = parts.select("run", "source").join(trees, F.col("source").eqNullSafe(F.col("name")))
    parts = parts.select(F.col("run").alias("in_run"), "name", "tree", "first", "leaves")
    rows = leaves.join(parts, (F.col("run") == F.col("in_run")) & F.col("source").eqNullSafe(F.col("name")))
    return staged(rows.select("run", "tree", (F.col("idx") - F.col("first")).alias("place"), "leaves", "first", "doc_id", "leaf", "claim"))


def prove(docs: DataFrame, claim: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """Per row: its leaf, its source's root, the root of all, its proof's hash, and the root that follows from ``claim``.

    ``claim`` is the leaf that a receiver computes from the row it was given, by
    default that of the row itself. ``verified`` says whether it leads to the root.
    """
    rows = placed_leaves(docs, leaf() if claim is None else claim, FAN**levels)
    nodes = grow(rows.select("tree", "place", F.col("leaf").alias("digest"), "leaves", "first"), levels)
    height = sum(F.when(F.col("leaves") > FAN**i, 1).otherwise(0) for i in range(39))
    tops = rows.where("place = 0").select("tree", height.alias("level"))
    sources = tops.count()
    roots = nodes.join(tops, ["tree", "level"]).select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), "digest")
    above = staged(grow(roots.withColumns({"leaves": F.lit(sources).cast("long"), "first": F.lit(0).cast("long")}), levels))
    root = above.where((F.col("level") == len(widths(sources)) - 1)).first() if sources else None
    rows = rows.drop("first").withColumns({"sources": F.lit(sources).cast("long"), "root": F.lit(root and root["digest"]).cast("string")})

    wanted = rows.select("run", "tree", "place", "leaves", "sources").groupBy("run").applyInPandas(_wanted, "run long, tree long, level int, place long")
    fetched = wanted.join(nodes.union(above), ["tree", "level", "place"]).select("run", "tree", "level", "place", "digest")
    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    proofs = rows.groupBy("run").cogroup(fetched.groupBy("run")).applyInPandas(_prove, schema)
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
