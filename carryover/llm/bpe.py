"""Encode and decode texts with a byte-pair tokenizer file.

Tokenizers of this kind drop white space, so words are encoded apart and each
worker remembers those it has met, by a hash of 64 bits. A stretch without
white space can be very long; it is encoded by tree concatenation: pieces are
encoded side by side, and around each join a growing window is encoded again
until it shares a token with both sides. Byte-pair encodings are fixed by their neighbouring tokens, so the
pieces then fit together as if the stretch had been encoded at once.

A null text is empty: no tokens, and an empty text when decoded. Rows are
worked on one by one, so repeated rows and ids give repeated results.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from carryover.llm.arrays import is_space, located_words, text_bytes

PIECE = 4096
WINDOW = 64
REMEMBERED = 96 << 20  # bytes of remembered words and their tokens
_TEXTS = 512
_LINE = 500


class Tokens:
    """Token ids with the characters each covers, counted in the whole text."""

    def __init__(self, encoding: Encoding, start: int):
        self.ids = encoding.ids
        self.spans = [(a + start, b + start) for a, b in encoding.offsets]

    def joined(self, n: int, middle: Tokens, first: int, last: int, right: Tokens, skip: int) -> Tokens:
        """Own tokens up to ``n``, then ``middle[first:last]``, then the right ones from ``skip``."""
        out = object.__new__(Tokens)
        out.ids = self.ids[:n] + middle.ids[first:last] + right.ids[skip:]
        out.spans = self.spans[:n] + middle.spans[first:last] + right.spans[skip:]
        return out


class Codec:
    """A tokenizer with the words it has encoded so far: their hashes in order, and all their ids in one array."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # an added token that a cut goes through is seen only from this far away
        self.margin = max((len(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()), default=0)
        highest = max(self.tokenizer.get_vocab(with_added_tokens=True).values(), default=0)
        self.type = np.min_scalar_type(highest)  # narrow ids leave room for more words
        self.forget()

    def forget(self) -> None:
        self.hashes, self.ids = np.empty(0, np.uint64), np.empty(0, self.type)
        self.starts, self.sizes = np.empty(0, np.int32), np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text. Words that none had before are encoded in one go."""
        data, where = text_bytes(texts)
        hashes, places = located_words(data, where, fold_case=False)
        own, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        if sum(x.nbytes for x in (self.hashes, self.starts, self.sizes, self.ids)) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.hashes, own)
        new = np.append(self.hashes, np.uint64(0))[at] != own
        new |= at == len(self.hashes)
        if new.any():
            starts = places[first[new]]
            spaces = np.append(np.flatnonzero(is_space(data)), len(data))
            ends = np.minimum(*[x[np.searchsorted(x, starts, "right")] for x in (spaces, where)])  # at white space or with the text
            whole = data.tobytes()
            self.learn(own[new], [whole[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())])
            at = np.searchsorted(self.hashes, own)
        at = at[back]
        n = self.sizes[at]
        ids = self.ids[np.repeat(self.starts[at] - np.cumsum(n) + n, n) + np.arange(n.sum())].astype("<u4")
        ends = np.append(0, np.cumsum(n))[np.searchsorted(places, where)].tolist()
        return [ids[a:b] for a, b in zip(ends, ends[1:])]

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words, in order of their hashes; many to a line, as short calls cost more than the words."""
        starts, sizes, found, end = np.zeros(len(words), np.int32), np.zeros(len(words), np.int32), [self.ids], len(self.ids)
        long = np.array([len(w) > PIECE for w in words])
        short = np.flatnonzero(~long)
        for at in range(0, len(short), _LINE):
            line = short[at : at + _LINE]
            texts = [words[i] for i in line.tolist()]
            encoding = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
            places = np.fromiter(chain.from_iterable(encoding.offsets), np.int64)[::2]
            cuts = np.searchsorted(places, np.cumsum([0, *[len(t) + 1 for t in texts]]))
            starts[line], sizes[line] = end + cuts[:-1], np.diff(cuts)
            found.append(np.array(encoding.ids, self.type))
            end += len(found[-1])
        for i in np.flatnonzero(long).tolist():
            found.append(np.array(self.encode_long(words[i]), self.type))
            starts[i], sizes[i] = end, len(found[-1])
            end += len(found[-1])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts, self.sizes = np.insert(self.starts, at, starts), np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate(found)

    def encode_long(self, text: str, piece: int = PIECE, window: int = WINDOW) -> list[int]:
        """Encode pieces at once, then join them two by two up to the whole text."""
        starts = range(0, len(text), piece)
        encoded = self.tokenizer.encode_batch([text[i : i + piece] for i in starts], add_special_tokens=False)
        parts = [(i, min(i + piece, len(text)), Tokens(e, i)) for i, e in zip(starts, encoded)]
        while len(parts) > 1:
            pairs = zip(parts[::2], parts[1::2])
            parts = [(a, c, self._join(text, a, b, c, x, y, window)) for (a, b, x), (_, c, y) in pairs] + parts[len(parts) & ~1 :]
        return parts[0][2].ids if parts else []

    def _join(self, text: str, start: int, middle: int, end: int, left: Tokens, right: Tokens, window: int) -> Tokens:
        while True:
            a, b = max(start, middle - window), min(end, middle + window)
            again = Tokens(self.tokenizer.encode(text[a:b], add_special_tokens=False), a)
            own = {t: i for i, t in enumerate(zip(again.ids, again.spans))}
            n = first = 0  # nothing of the left side stays if the window reaches its start
            agreed = a == start
            for i in range(len(left.ids) - 1, -1, -1):
                if agreed or left.spans[i][0] < a + self.margin:
                    break
                if left.spans[i][1] <= middle - self.margin and (j := own.get((left.ids[i], left.spans[i]))) is not None:
                    n, first, agreed = i, j, True
            skip, last = len(right.ids), len(again.ids)
            fits = b == end
            for i in range(len(right.ids)):
                if fits or right.spans[i][1] > b - self.margin:
                    break
                if right.spans[i][0] < middle + self.margin:
                    continue
                if (j := own.get((right.ids[i], right.spans[i]))) is not None and j > first:
                    skip, last, fits = i, j, True
            if agreed and fits:
                return left.joined(n, again, first, last, right, skip)
            window *= 2

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self.tokenizer.decode_batch([x.tolist() for x in ids], skip_special_tokens=False)


@lru_cache(1)
def codec(path: str) -> Codec:
    """One tokenizer for all tasks of a Python worker."""
    with open(path) as file:
        if json.load(file).get("decoder") is not None:
            raise ValueError(f"{path} decodes with white space; words cannot be encoded apart")
    return Codec(path)


def encoded(path: str, texts: pa.Array) -> list[np.ndarray]:
    """The ids of each text; a null text has none."""
    found = []
    for at in range(0, len(texts), _TEXTS):
        found += codec(path).encode(texts.slice(at, _TEXTS))
    return found


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Replace the text column by its token ids in column ``into``; a column of that name gives way."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        found = encoded(tokenizer_file, texts)
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([*found, np.empty(0, "<u4")]).astype(np.int32))

    others = [F.col("`" + c.replace("`", "``") + "`") for c in docs.columns if c not in (text, into)]
    return docs.select(*others, ids(F.col(text)).alias(into))


def decode(rows: DataFrame, tokenizer_file: str, ids: str = "ids", into: str = "text") -> DataFrame:
    """Replace the column of token ids by the text they stand for; null ids are none."""

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        return pa.array(codec(tokenizer_file).decode([np.array(x or [], np.uint32) for x in lists.to_pylist()]), pa.string())

    others = [F.col("`" + c.replace("`", "``") + "`") for c in rows.columns if c not in (ids, into)]
    return rows.select(*others, texts(F.col(ids)).alias(into))


def round_trip_report(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode each text; return token count and SHA-256 of the ids and of the decoded text."""

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def report(texts: pa.Array) -> pa.Array:
        counts, ids_hashes, text_hashes = [], [], []
        for at in range(0, len(texts), _TEXTS):
            ids = encoded(tokenizer_file, texts.slice(at, _TEXTS))
            counts += [len(x) for x in ids]
            ids_hashes += [hashlib.sha256(x.tobytes()).hexdigest() for x in ids]
            text_hashes += [hashlib.sha256(x.encode()).hexdigest() for x in codec(tokenizer_file).decode(ids)]
        columns = [pa.array(counts, pa.int64()), pa.array(ids_hashes, pa.string()), pa.array(text_hashes, pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", report("text").alias("r")).select("doc_id", "r.*")
