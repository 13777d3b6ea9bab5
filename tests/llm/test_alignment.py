"""Alignments of two tokenizers against plain versions, on small rows made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from carryover.llm import alignment


def plain_links(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    spans = [list(zip([0, *ends], ends)) for ends in (a, b)]
    return [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (u, v) in enumerate(spans[1]) if s < v and u < e]


def test_runs_are_skipped_and_groups_found():
    pick = random.Random(3)
    for share in (0, 0.1, 0.5, 0.95, 1):
        for n in (0, 1, 2, 7, 60):
            both = [x for x in range(1, n) if pick.random() < share]
            a, b = (sorted({*both, *[x for x in range(1, n) if pick.random() < 0.3], *([n] if n else [])}) for _ in range(2))
            link_a, link_b, begins_a, begins_b = alignment.align(a, b)
            assert sorted(zip(link_a.tolist(), link_b.tolist())) == plain_links(a, b)
            common = {0, *a} & {0, *b}
            assert begins_a.tolist() == [s in common for s in [0, *a][: len(a)]]
            assert begins_b.tolist() == [s in common for s in [0, *b][: len(b)]]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_report_equals_a_plain_alignment(spark):
    import sentencepiece
    from tokenizers import Tokenizer

    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    pick = random.Random(8)
    parts = ["the", " ", "  ", "\n", "ing", "é", "日本", "<s>", "<|endoftext|>", "<0x0A>", "'s", "123", " ", "\t", "word", " word", "…", "😀", "\x1c", "　 "]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randrange(60))) for _ in range(300)]
    texts += [None, "", " ", "a ▁ b", "plain words", "plain words", "x" * 5000, "\n \n"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "plain words", None, None), (3, texts[3], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string, n_a int").repartition(4)

    left, right = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    left.encode_special_tokens = True
    bytes_of = {i: t for t, i in left.get_vocab().items()}
    decoder = {c: alignment._byte_level({c: 0})[0] for c in {c for t in bytes_of.values() for c in t}}
    made = []
    for doc_id, text, *_ in rows:
        a, b = (left.encode(" " + text, add_special_tokens=False).ids, right.encode(text)) if text else ([], [])
        sizes_b = [right.id_to_piece(i) for i in b]
        sizes_b = [bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, sizes_b)]
        sizes_a = [b"".join(decoder.get(c, c.encode()) for c in bytes_of[i]) for i in a]
        if not text or not b"".join(sizes_a) == b"".join(sizes_b) == b" " + text.encode():
            a, b, sizes_a, sizes_b = [], [], [], []
        ends = [[sum(map(len, s[: k + 1])) for k in range(len(s))] for s in (sizes_a, sizes_b)]
        links = [(a[i], b[j]) for i, j in plain_links(*ends)]
        groups, start = [], (0, 0)
        for cut in sorted(set(ends[0]) & set(ends[1])):
            to = tuple(e.index(cut) + 1 for e in ends)
            groups.append("|".join(",".join(map(str, ids[s:t])) for ids, s, t in zip((a, b), start, to)))
            start = to
        made.append((doc_id, len(a), len(b), groups, links))
    count = Counter(p for *_, links in made for p in set(links))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    expected = Counter(
        (d, a, b, len(g), len(x), hashlib.sha256(";".join(g).encode()).hexdigest() if g else "", sum(count[p] == best[p[0]] for p in x), sum(count[p] for p in x))
        for d, a, b, g, x in made
    )
    assert Counter(map(tuple, alignment.alignment_report(docs, *files).collect())) == expected
    assert sum(1 for _, a, *_ in made if a) > 280
    assert alignment.alignment_report(docs.limit(0), *files).count() == 0
