"""Token files: round trips of single segments and of whole tables, with rows made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest

from carryover.llm import token_files
from carryover.llm.token_files import Segment, TokenFile, Writer, chunk_widths, neighbours, pack


@pytest.mark.parametrize("ids", [
    [],
    [0],
    [7] * 513,
    [0xFFFFFFFF, 0, 1],
    [i * i % 50_000 for i in range(5000)],
    [1 << (i % 32) for i in range(1024)],
])
def test_any_id_of_a_segment_is_read_alone(ids):
    ids = np.array(ids, "<u4")
    segment = Segment(np.frombuffer(pack(ids), np.uint8))
    assert segment.n == len(ids) and segment.read(0, len(ids)).tolist() == ids.tolist()
    pick = random.Random(1)
    for _ in range(200 if len(ids) else 0):
        a = pick.randrange(len(ids))
        b = pick.randrange(a, len(ids) + 1)
        assert segment.read(a, b).tolist() == ids[a:b].tolist() and segment.read(a, a + 1)[0] == ids[a]


def test_chunks_fit_the_ids():
    assert chunk_widths(np.array([3] * 1000)) == [2]
    assert chunk_widths(np.array([3] * 1000 + [60_000])) == [2, 14]


def test_files_hold_several_segments(tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT", 100)
    ids = np.random.default_rng(1).integers(0, 50_000, 1234).astype("<u4")
    writer = Writer(str(tmp_path / "a"))
    for part in np.split(ids, [5, 5, 400, 401, 1000]):
        writer.add(part)
    writer.close()
    file = TokenFile(str(tmp_path / "a"))
    assert len(file) == 1234 and [file[i] for i in range(0, 1234, 7)] == ids[::7].tolist()
    assert file.read(90, 910).tolist() == ids[90:910].tolist() and file.read(4, 4).tolist() == []
    with pytest.raises(IndexError):
        file[1234]


def test_neighbours_are_read_together():
    files, n = ["a"] * 4 + ["b"] * 3, [3, 4, 90, 2, 5, 1, 1]
    first = [0, 3, 7, 97, 0, 5, 8]  # the last one doesn't follow the one before
    assert list(neighbours(files, first, n, most=10)) == [(0, 2), (2, 3), (3, 4), (4, 6), (6, 7)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_documents_are_read_back_in_order(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pick = random.Random(2)
    rows = [(i * 3, " ".join(f"word{pick.randrange(99)}" for _ in range(pick.randrange(40))), "part", 1) for i in range(300)]
    rows += [(1, None, None, None), (4, "", "", 2), (7, "<|endoftext|> é" * 3000, "x", 3), (None, "no id", "x", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, first int").repartition(5)
    folder = token_files.write_tokens(docs, path, end_id=2)
    start, expected = 0, []
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in token_files.stored_documents(spark, folder).orderBy("start").collect()] == expected
    assert token_files.stored_documents(spark, token_files.write_tokens(docs.limit(0), path, 2)).count() == 0


def test_writers_need_a_mounted_folder(spark):
    with pytest.raises(ValueError, match="mounted"):
        token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), "", 2, "hdfs://store/tokens")
