"""Proofs of single rows against trees built plainly, on small rows made up for the tests."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from carryover.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string, tree int"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return h(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in row[:5]])


def plain_tree(leaves: list[str]) -> tuple[str, list[list[list[str]]]]:
    """Root, and for each leaf what stands beside its way up."""
    ways, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            start = i // 3 * 3
            ways[leaf].append((nodes[start:i], nodes[i + 1 : start + 3]))
        nodes = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        at = [i // 3 for i in at]
    return nodes[0], ways


def expected(rows: list[tuple], received) -> list[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r)))
        trees.append((own, *plain_tree([plain_leaf(r) for r in own])))
    root, above = plain_tree([t[1] for t in trees])
    found = []
    for (own, subroot, ways), top in zip(trees, above):
        for row, way in zip(own, ways):
            folded = plain_leaf(received(row))
            for before, after in way + top:
                folded = h(*before, folded, *after)
            beside = h(*[x for before, after in way + top for x in before + after])
            found.append((row[0], plain_leaf(row), subroot, root, beside, folded, folded == root))
    return found


def made_rows(n: int) -> list[tuple]:
    pick = random.Random(n)
    sources = [None, "", "é", "z", *["hot"] * 9, *[f"s{i}" for i in range(n // 40)]]
    rows = [(i, pick.choice(sources), pick.choice([None, "en"]), pick.choice([None, i]), pick.choice([None, "", "a\nb", f"é{i}\n"]), "x", None) for i in range(n)]
    return rows + rows[:2] + [(None, "hot", None, None, None, None, None)] * 2 + [(None, None, "en", 1, "t", None, 1)]


@pytest.mark.parametrize("n", [0, 1, 700])
def test_proofs_equal_those_of_a_plain_tree(spark, n):
    rows = made_rows(n) if n != 1 else [(5, "only", None, 3, "a\nb", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    cut = F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    found = merkle.prove(docs, merkle.leaf(text=cut), levels=2)  # short runs, so that few rows already need several

    def received(row):
        return (*row[:4], row[4].replace("\n", ""), *row[5:]) if row[4] and row[0] is not None and row[0] % 2 == 0 else row

    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected(rows, received), key=key)


def test_an_empty_table_has_no_proofs(spark):
    assert merkle.prove(spark.createDataFrame([], SCHEMA)).count() == 0


def test_missing_nodes_are_as_few_as_possible():
    import numpy as np

    # leaves 0 to 2 give their parent; leaf 4 needs its two neighbours; the level above lacks one node of three
    assert [x.tolist() for _, x in merkle.missing_nodes(np.array([0, 1, 2, 4]), 9)] == [[3, 5], [2]]
    assert [x.tolist() for _, x in merkle.missing_nodes(np.arange(10), 10)] == [[], [], []]
