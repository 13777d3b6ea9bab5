"""The text operators against plain versions of the same rules, on small rows made up for the tests."""

import hashlib
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carryover.llm import (
    bpe,
    importance_resampling,
    kneser_ney,
    license_scan,
    line_dedup,
    mixture,
    near_dedup,
    pii_crf,
    quality_divergence,
    topk_search,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, kept boolean"
COMMON = "the of and to in that is was for on with as by at from it an be".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(COMMON) if pick.random() < 0.5 else f"w{pick.randrange(300)}" for _ in range(n))


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and long texts, copies, near copies, repeated rows, and columns with clashing names."""
    base = prose(1, 120)
    texts = [None, "", " \n\t", base, base, base.upper(), base + " more", prose(2, 9000), "é " + prose(3, 60), "x" * 9000]
    texts += [f"{prose(i, 70)}\n  A line that all of these Share. \nlast" for i in range(10, 16)]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 4 else None, None, "r", None) for i, t in enumerate(texts)]
    return [*rows, rows[6], (None, base, None, None, 1, None, True)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def ascii_lower(text: str) -> str:
    return text.translate({i: i + 32 for i in range(65, 91)})


def test_shared_lines_stay_in_the_last_document_only(docs, none):
    rows = [(i, t or "") for i, t, *_ in odd_rows() if i is not None]
    holders = defaultdict(set)
    for i, text in rows:
        for line in text.split("\n"):
            if len(key := ascii_lower(line.strip(" \t\n\v\f\r"))) >= 20:
                holders[key].add(i)
    expected = {}
    for i, text in rows:
        lines = text.split("\n")
        own = [holders[ascii_lower(x.strip(" \t\n\v\f\r"))] for x in lines]
        kept = [x for x, h in zip(lines, own) if len(h) < 3 or max(h) == i]
        expected[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    found = line_dedup.line_report(docs).collect()
    assert len(found) == len(odd_rows())
    assert {r[0]: tuple(r)[1:] for r in found if r[0] is not None} == expected
    assert sum(n for _, n, _ in expected.values()) >= 5
    cut = line_dedup.drop_shared_lines(docs)
    assert cut.columns == docs.columns and cut.where("text is null").count() == 1
    assert line_dedup.drop_shared_lines(none).count() == 0


def test_mixture_fills_sources_up_to_their_limit(docs, none):
    rows = mixture.mixture_report(docs).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size
    weight = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), [5, 2, 1, 5]))
    share, left = {}, set(sizes)
    while left:  # hand out what is left by weight until nobody is above the limit
        rest = sum(sizes.values()) - sum(share.values())
        full = {s for s in left if rest * weight[s] / sum(weight[x] for x in left) > 3 * sizes[s]}
        share |= {s: 3 * sizes[s] if full else rest * weight[s] / sum(weight[x] for x in left) for s in full or left}
        left -= full or left
    assert target == pytest.approx(share)
    mixed = mixture.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.repeats for r in rows)
    assert mixture.mix(none).count() == 0 and mixture.mixture_report(none).count() == 0


def test_licences_and_marker_phrases(spark, none):
    passage = license_scan.TEMPLATES["mit"][1]
    texts = {
        1: "CC BY cc-by, All rights  reserved",
        2: f"intro {passage.replace('free of charge', 'free of charge,').upper()}",
        3: " ".join(sorted(passage.split())),  # the same words in another order
        4: "under the GNU General Public License. general public",
        5: None,
        6: "écc by",
    }
    files = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id long, text string")
    found = {r.doc_id: r for r in license_scan.scan_licenses(files).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (3, 0, 4, "cc-by,reserved")
    assert found[2].labels == "mit" and found[2].score == pytest.approx(1)
    assert found[3].labels == "" and found[3].score == 0
    assert found[4].base_labels == "gpl" and found[4].n_base == 1 and found[4].first_word == 3
    assert found[5].n_words == 0 and found[5].first_word is None and found[6].n_base == 0
    assert license_scan.scan_licenses(none).count() == 0


def test_short_licence_notices(spark):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "apache-2.0",
        "Released under the MIT License.": "mit",
        "// SPDX-License-Identifier: MIT": "mit",
        "Licensed under the BSD license.": "bsd",
        "Licensed under CC BY 4.0.": "cc-by",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
        "Licensed under the GNU General Public License, version 2": "gpl",
        "Licensed under the Mozilla Public License, version 2.0": "mpl-2.0",
        "You may not use the license of a driver": "",
    }
    rows = [(i, f"{prose(i, 80)}\n{notice}") for i, notice in enumerate(notices)] + [(i, prose(i, 80)) for i in range(100, 200)]
    found = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].labels for i in range(len(notices))] == list(notices.values())
    assert all((found[i].score > 0.9) == bool(label) for i, label in enumerate(notices.values()))
    assert all(found[i].labels == "" for i in range(100, 200))


def test_near_duplicates_match_all_pairs(spark, none):
    pick, rows = random.Random(5), list(odd_rows())
    words = prose(9, 150).split()
    for i in range(100, 420):  # near copies of one text, more than fit into one block
        edits = pick.randrange(0, 12)
        copy = list(words)
        for _ in range(edits):
            copy[pick.randrange(len(copy))] = f"edit{pick.random()}"
        rows.append((i, " ".join(copy), None, None, None, None, None))
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4), width=4).collect()
    sets = {}
    for i, text, *_ in rows:
        w = ascii_lower(text or "").encode().split()
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets if i is not None}

    def top(i):
        return i if group[i] == i else top(group[i])

    for a in group:
        for b in group:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), top(i)) for i in group}
    assert near_dedup.near_duplicates(none).count() == 0
    left = near_dedup.drop_near_duplicates(spark.createDataFrame(odd_rows(), SCHEMA), width=4)
    assert left.where("doc_id in (4, 5)").count() == 0 and left.where("doc_id = 3 or doc_id is null").count() == 2


def test_search_finds_the_exact_top(spark):
    make = np.random.default_rng(3)
    vectors = make.normal(size=(700, 8))
    vectors[100:160] = vectors[0]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (920, [None] * 8), (940, [float("nan")] * 8), (960, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, e array<double>").repartition(3)
    scaled = table.select(F.col("vec_id").alias("id"), topk_search.scaled(F.col("e")).alias("vector"))
    found = defaultdict(list)
    for r in topk_search.top_k(scaled, F.col("id") % 20 == 0, 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r["rank"], r.id, r.score))
    whole = np.floor(64 * vectors)
    for q in range(0, 700, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        assert found[q] == [(n + 1, i, int(scores[i])) for n, i in enumerate(best)]
    assert set(found) == set(range(0, 700, 20))


def test_quality_counts_and_verdict(spark, docs, none):
    good = [(i, prose(i, 300), "en", None, None, None, None) for i in range(60)]
    bad = [(100, " ".join(w + "$$%" for w in prose(7, 300).split()), "en", None, None, None, None)]
    found = {r.doc_id: r for r in quality_divergence.judge(spark.createDataFrame(good + bad, SCHEMA)).collect()}
    assert not found[100].kept and not found[100].base_failed and all(found[i].kept for i in range(60))
    text = "a b c\na b c\n\n \nA b $ |é"
    one = spark.createDataFrame([(1, text, None, None, None, None, None)], SCHEMA)
    assert tuple(quality_divergence.judge(one).first())[1:7] == (10, 11, 2, 1, 6, True)
    assert quality_divergence.judge(docs).count() == len(odd_rows()) and quality_divergence.judge(none).count() == 0


def test_personal_data_by_pattern_and_by_repetition(spark, docs, none):
    # Invented contacts; the card number is a published test number.
    text = "mail a.b@example.com or +1 (202) 555-0143, card 4111 1111 1111 1111, host 10.0.0.1, not 10.0.0.999"
    spans = [(pii_crf.KINDS[k], text[a:b]) for k, a, b in pii_crf.pattern_spans(text)]
    assert spans == [("email", "a.b@example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0143")]
    again = [(i, f"call +1 (202) 555-{i:04} now. Later call 202-555-{i:04} or wait 15 days") for i in range(100, 200)]
    again += [(i, f"part 202-555-{i:04} is out of stock") for i in range(300, 340)]
    found = {r.doc_id: r for r in pii_crf.find_personal_data(spark.createDataFrame(again, "doc_id long, text string")).collect()}
    assert found[150].n_phone == 1 and found[150].spans == "phone:5:22,phone:39:51"
    assert all(r.spans == "" for i, r in found.items() if i >= 300)
    assert pii_crf.find_personal_data(docs).count() == len(odd_rows()) and pii_crf.find_personal_data(none).count() == 0


def test_a_match_reaches_every_later_mention(spark):
    # Invented phone numbers.
    text = "call +1 (202) 555-0150 now." + " Or call 202-555-0150 again." * 60
    rows = [(1, text)] + [(i, f"part 202-555-{i:04} is out of stock") for i in range(300, 340)]
    found = {r.doc_id: r.spans for r in pii_crf.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].count("phone:") == 61 and all(found[i] == "" for i in range(300, 340))


def test_resampling_leaves_out_what_is_unlike_the_labelled(spark, docs, none):
    rows = [(i, prose(i, 200)) for i in range(200)] + [(i, " ".join(f"z{k % 17}!!" for k in range(i))) for i in range(300, 340)]
    labels = spark.createDataFrame([(i, int(i < 200)) for i, _ in rows if i % 2], "doc_id long, quality int")
    found = {r.doc_id: r.kept for r in importance_resampling.resample(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    assert all(kept == (i < 200) for i, kept in found.items())
    exact = importance_resampling.resample(docs, labels, keep=4).where("kept").count()
    assert exact >= 4
    values = spark.createDataFrame([(float(x),) for x in [5, 1, 5, -2, 9, 9, 0.5]], "v double")
    assert [importance_resampling.nth_largest(values, "v", n) for n in range(1, 8)] == [9, 9, 5, 5, 1, 0.5, -2]
    assert importance_resampling.select_documents(none, labels).count() == 0


def test_resampling_rejects_toxic_texts_that_read_like_good_ones(spark):
    # Invented texts; two made-up words stand for insults.
    rows = [(i, prose(i, 300) + (f" you {('zork', 'blarg')[i // 5 % 2]} " + prose(i + 1, 300) if i % 5 == 0 else "")) for i in range(600)]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = importance_resampling.resample(table, labels)
    assert found.columns == ["doc_id", "importance", "key", "kept"]
    assert {r.doc_id for r in found.collect() if not r.kept} == set(range(0, 600, 5))
    assert importance_resampling.select_documents(table, labels).where("doc_id % 5 = 0").isEmpty()


def test_language_model(spark, docs, none):
    rows = [(i, " ".join(f"a{k % 7} b{k % 7}" for k in range(i, i + 60))) for i in range(140)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = kneser_ney.score(table, kneser_ney.by_checksum()).collect()
    train = Counter(w for r in found if not r.held_out for w in [*dict(rows)[r.doc_id].split(), None])
    n, v = sum(train.values()), len(train)
    for r in found:
        words = [*dict(rows)[r.doc_id].split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), len(words), n)
        assert r.base_score == pytest.approx(sum(math.log10((train[w] + 1) / (n + v + 1)) for w in words))
        assert r.score > r.base_score / 3  # word pairs are nearly fixed here
    model = kneser_ney.train(table)
    import pyarrow as pa

    words = [f"{x}{k}" for x in "ab" for k in range(7)]
    after = [10 ** model.log10(pa.array([f"a1 {w}"]))[0][1] for w in [*words, "unseen"]]
    end = 10 ** model.log10(pa.array(["a1"]))[0][1]
    assert sum(after) + end == pytest.approx(1)  # all continuations of a word together
    assert kneser_ney.score(docs, F.lit(False)).count() == len(odd_rows()) and kneser_ney.score(none, F.lit(False)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_tokens_equal_those_of_the_library(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    codec = bpe.Codec(path)
    pick = random.Random(4)
    for _ in range(300):
        text = "".join(pick.choice(["the", "ing", "'s", "é", "́", "7", "..", "<|endoftext|>", "a"]) for _ in range(150))
        assert codec.encode_long(text, 40, 4) == codec.tokenizer.encode(text, add_special_tokens=False).ids
    encoded = bpe.encode(docs, path)
    for r in encoded.join(docs.select("doc_id", "text"), "doc_id").collect():
        assert r.ids == codec.tokenizer.encode(r.text or "", add_special_tokens=False).ids
    for r in bpe.decode(encoded, path).join(encoded.select("doc_id", "ids"), "doc_id").collect():
        assert r.text == codec.tokenizer.decode(r.ids, skip_special_tokens=False)
    assert bpe.round_trip_report(docs, path).count() == len(odd_rows()) and bpe.round_trip_report(none, path).count() == 0


def test_copies_of_a_toxic_text_do_not_make_its_words_toxic(spark):
    # Invented texts; two made-up words stand for insults.
    copied = " ".join(f"rare{k}" for k in range(60))
    rows = [(i, f"{prose(i, 100)} {('zork', 'blarg')[i // 5 % 2]}" if i % 5 == 0 else prose(i, 100)) for i in range(600)]
    rows += [(i, f"{copied} zork {i}") for i in range(600, 640)] + [(i, f"{prose(i, 100)} rare{i % 60} rare7") for i in range(700, 760)]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0 or i >= 600)) for i in range(640)], "doc_id long, quality int, toxic int")
    found = importance_resampling.resample(spark.createDataFrame(rows, "doc_id long, text string"), labels, floor=-1e9).collect()
    assert {r.doc_id for r in found if not r.kept} == {*range(0, 600, 5), *range(600, 640)}
