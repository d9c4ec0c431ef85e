"""Byte-level BPE: encode texts to token ids and decode them again.

Each word is merged with a segment tree over the ranks of its adjacent pairs. The root names the
leftmost pair of the lowest rank; merging it changes three leaves, and each change climbs
``log2(length)`` levels. The trees of all words of similar length are updated together as rows
of one array.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from riverkit.llm.words import slices, spread
from riverkit.session import ship_package

# White space as the vocabulary's word pattern counts it.
SPACE = r"\p{White_Space}"
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)

# The same for texts of ASCII characters only, where Python's own engine is quicker.
ASCII_WORDS = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII
)

# Array cells of all trees that are merged at a time: they stay in a core's cache.
TREE_CELLS = 1 << 17

# Words of more bytes are merged one at a time.
LONG_WORD = 2048

# Encoded words that a task keeps for later texts, about 50 MB.
KEPT_WORDS = 200_000

# Bytes of text that are encoded at a time.
SLICE_BYTES = 1 << 19


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1
    characters stand for themselves, the other bytes for the letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class Vocabulary:
    """Token ids, merge ranks and token bytes of a ``tokenizers`` JSON file."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("only byte-level BPE vocabularies are supported")
        ids = spec["model"]["vocab"]
        letters = byte_letters()
        self.first = np.array([ids[x] for x in letters], np.int64)
        self.size = max([*ids.values(), *(x["id"] for x in spec["added_tokens"])]) + 1
        pairs = [x.split(" ") if isinstance(x, str) else x for x in spec["model"]["merges"]]
        codes = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(codes)
        self.codes, self.ranks = codes[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.cut = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len)[::-1])) or r"(?!)")
        to_byte = {x: b for b, x in enumerate(letters)}
        self.bytes: list[bytes] = [b""] * self.size
        for token, i in ids.items():
            self.bytes[i] = bytes(to_byte[x] for x in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.forget()

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, or the number of merges if the pair never merges."""
        code = left * self.size + right
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        found = (self.codes[at] == code) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[at], len(self.codes))

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge rows of byte tokens, padded with -1 to a power of two, until no pair is left.
        Merged-away cells become -1."""
        rows, width = symbols.shape
        none = len(self.codes) * width
        tree = np.full((rows, 2 * width), none, np.int64)
        place = np.arange(width)
        rank = self.rank(symbols[:, :-1], symbols[:, 1:])
        tree[:, width:-1] = np.where(rank < len(self.codes), rank * width + place[:-1], none)
        for k in range(width - 1, 0, -1):
            tree[:, k] = np.minimum(tree[:, 2 * k], tree[:, 2 * k + 1])
        after = np.tile(np.append(place[1:], -1), (rows, 1))
        before = np.tile(place - 1, (rows, 1))
        live = np.flatnonzero(tree[:, 1] < none)
        while len(live):
            best = tree[live, 1]
            at = best % width
            gone = after[live, at]
            symbols[live, at] = self.merged[best // width]
            symbols[live, gone] = -1
            right = after[live, gone]
            after[live, at] = right
            has = right >= 0
            before[live[has], right[has]] = at[has]
            left = before[live, at]
            own = symbols[live, at]
            leaves = []
            for a, first, second in (
                (at, own, np.where(has, symbols[live, right], -1)),
                (np.where(left >= 0, left, gone), np.where(left >= 0, symbols[live, left], -1), own),
                (gone, np.full_like(own, -1), own),
            ):
                rank = self.rank(first, second)
                tree[live, width + a] = np.where(rank < len(self.codes), rank * width + a, none)
                leaves.append(width + a)
            while leaves[0][0] > 1:
                leaves = [k >> 1 for k in leaves]
                for k in leaves:
                    tree[live, k] = np.minimum(tree[live, 2 * k], tree[live, 2 * k + 1])
            live = live[tree[live, 1] < none]
        return symbols

    def merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one long word, with the same tree as plain numbers: an update ends where it changes
        nothing above."""
        width = 1 << (len(symbols) - 1).bit_length()
        none = len(self.codes) * width
        merged, size = self.merged.tolist(), self.size
        ranks = dict(zip(self.codes.tolist(), self.ranks.tolist(), strict=True))
        row = np.array(symbols)
        rank = self.rank(row[:-1], row[1:])
        tree = np.full(2 * width, none, np.int64)
        tree[width:width + len(rank)] = np.where(rank < len(self.codes), rank * width + np.arange(len(rank)), none)
        level = width
        while level > 1:
            tree[level // 2:level] = np.minimum(tree[level:2 * level:2], tree[level + 1:2 * level:2])
            level //= 2
        tree = tree.tolist()
        after, before = [*range(1, len(symbols)), -1], list(range(-1, len(symbols) - 1))

        def update(at: int, right: int) -> None:
            found = ranks.get(symbols[at] * size + symbols[right]) if right >= 0 else None
            value = none if found is None else found * width + at
            node = width + at
            while node and tree[node] != value:
                tree[node] = value
                other = tree[node ^ 1]
                value = value if value < other else other
                node >>= 1

        while tree[1] < none:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            symbols[at] = merged[rank]
            right = after[at] = after[gone]
            if right >= 0:
                before[right] = at
            symbols[gone] = -1
            update(gone, -1)
            update(at, right)
            if before[at] >= 0:
                update(before[at], at)
        return [x for x in symbols if x >= 0]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and the number of each word."""
        raw = [x.encode() for x in words]
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        data = self.first[np.frombuffer(b"".join(raw), np.uint8)]
        start = np.cumsum(size) - size
        width = 1 << np.ceil(np.log2(np.maximum(size, 2))).astype(np.int64)
        count = np.zeros(len(raw), np.int64)
        parts = []
        for k in np.flatnonzero(size > LONG_WORD):
            ids = np.array(self.merge_long(data[start[k]:start[k] + size[k]].tolist()), np.int64)
            count[k] = len(ids)
            parts.append((np.array([k]), ids))
            width[k] = 0
        for w in np.unique(width[width > 0]):
            chosen = np.flatnonzero(width == w)
            step = max(1, TREE_CELLS // int(w))
            for some in (chosen[i:i + step] for i in range(0, len(chosen), step)):
                place = np.arange(w)
                inside = place < size[some, None]
                symbols = np.where(inside, data[np.where(inside, start[some, None] + place, 0)], -1)
                symbols = self.merge(symbols)
                count[some] = (symbols >= 0).sum(1)
                parts.append((some, symbols[symbols >= 0]))
        first = np.cumsum(count) - count
        out = np.empty(int(count.sum()), np.int64)
        for some, ids in parts:
            out[spread(first[some], count[some])] = ids
        return out, count

    def learn(self, words: list[str]) -> None:
        """Encode the words not met so far. They are kept for the texts to come, and all are
        forgotten once there are more than KEPT_WORDS of them."""
        if len(self.known) > KEPT_WORDS:
            self.forget()
        new = [x for x in dict.fromkeys(words) if x not in self.known]
        if not new:
            return
        ids, count = self.encode_words(new)
        first = np.cumsum(count) - count
        for token in self.special.keys() & set(new):
            at = new.index(token)
            ids[first[at]], count[at] = self.special[token], 1
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.first_id = np.append(self.first_id, first + len(self.ids))
        self.id_count = np.append(self.id_count, count)
        self.ids = np.append(self.ids, ids.astype("<u4"))

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.first_id, self.id_count = np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, "<u4")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text. A special token's string in a text is that token."""
        words: list[str] = []
        ends = [0]
        for text in texts:
            pattern = ASCII_WORDS if text.isascii() else WORDS
            at = 0
            for m in self.cut.finditer(text):
                words += pattern.findall(text[at:m.start()])
                words.append(m[0])
                at = m.end()
            words += pattern.findall(text[at:] if at else text)
            ends.append(len(words))
        self.learn(words)
        used = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        stream = self.ids[spread(self.first_id[used], self.id_count[used])]
        total = np.concatenate(([0], np.cumsum(self.id_count[used])))[ends]
        return [stream[a:b] for a, b in zip(total[:-1], total[1:], strict=True)]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(source: str) -> Vocabulary:
    return Vocabulary(source)


def bpe_tokens(
    docs: DataFrame, text: str = "text", path: str | None = None, decode: bool = True
) -> DataFrame:
    """The documents with ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers) and, if
    asked for, ``decoded``: the text that the ids stand for.

    ``path`` names the vocabulary, by default ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names. It is read on the driver and sent to the tasks. Ids
    equal those of the ``tokenizers`` library without added special tokens. A null or empty text
    has no tokens. Columns of ``docs`` with the names of new ones are replaced.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())
    ship_package(docs.sparkSession)
    new = ["n_tokens", "ids"] + ["decoded"] * decode
    rest = [x for x in docs.columns if x not in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(source.value)
        for part in slices(batches, text, SLICE_BYTES):
            ids = vocab.encode([x or "" for x in part[text].to_pylist()])
            columns = [part[x] for x in rest]
            columns += [pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())]
            if decode:
                columns.append(pa.array([vocab.decode(x) for x in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=[*rest, *new])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in rest]
    kinds = ["n_tokens long", "ids binary"] + ["decoded string"] * decode
    return docs.mapInArrow(run, ", ".join([*fields, *kinds]))
