"""Scores of the language model against the formulas worked out plainly, on texts made up for the test."""

import math
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from carryover.llm import kneser_ney
from carryover.session import shared_dir


def discounts(counts: list[int]) -> list[float]:
    n = Counter(counts)
    y = n[1] / (n[1] + 2 * n[2])
    raw = [i - (i + 1) * y * n[i + 1] / n[i] for i in (1, 2, 3)]
    return [0, *(min(max(d, 0.05), top) for d, top in zip(raw, (0.95, 1.9, 2.9)))]


@pytest.mark.parametrize("shard_tokens", [kneser_ney.SHARD_TOKENS, 300])  # all runs in one place; many places, and words too frequent for one
def test_scores_equal_a_plain_model(spark, monkeypatch, shard_tokens):
    monkeypatch.setattr(kneser_ney, "SHARD_TOKENS", shard_tokens)
    pick = random.Random(6)
    words = [f"w{int(pick.paretovariate(0.6)) % 400}" for _ in range(4000)]
    rows = [(i, " ".join(words[i * 20 : i * 20 + 20])) for i in range(200)] + [(200, "never w1 Seen w2"), (201, None), (202, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.score for r in kneser_ney.score(table, F.col("doc_id") >= 180).collect()}

    texts = {i: [None, None, *(t or "").lower().split(), None] for i, t in rows}
    runs = Counter(r for i, t in texts.items() if i < 180 for r in zip(t, t[1:], t[2:]))
    pairs = Counter((v, w) for _, v, w in runs)  # different words before each pair
    before = Counter(w for _, w in pairs)
    d, mid, low = (discounts(list(c.values())) for c in (runs, pairs, before))
    spare = sum(low[min(n, 3)] for n in before.values()) / len(pairs) / (len(before) + 1)  # unseen words count as one more
    after_pair, after_word = {}, {}
    for (u, v, _), n in runs.items():
        after_pair.setdefault((u, v), []).append(n)
    for (v, _), n in pairs.items():
        after_word.setdefault(v, []).append(n)

    def mixed(n, after, d, lower):
        if not after:
            return lower
        return (n - d[min(n, 3)] + sum(d[min(x, 3)] for x in after) * lower) / sum(after)

    def chance(u, v, w):
        single = (before[w] - low[min(before[w], 3)]) / len(pairs) + spare
        return mixed(runs[u, v, w], after_pair.get((u, v)), d, mixed(pairs[v, w], after_word.get(v), mid, single))

    for i, text in texts.items():
        assert found[i] == pytest.approx(sum(math.log10(chance(*r)) for r in zip(text, text[1:], text[2:])))


def test_files_take_less_room_than_the_texts(spark):
    pick = random.Random(7)
    rows = [(i, " ".join(f"w{int(pick.paretovariate(0.5)) % 5000}" for _ in range(1000))) for i in range(200)]  # nearly every run occurs once
    folder = Path(re.sub("^file:", "", shared_dir(spark)))

    def written():
        return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())

    before = written()
    assert kneser_ney.score(spark.createDataFrame(rows, "doc_id long, text string"), kneser_ney.by_checksum()).count() == 200
    assert written() - before < sum(len(text) for _, text in rows)
