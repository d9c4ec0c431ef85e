"""Align the tokens that two tokenizers cut the same text into.

Wherever a token of both ends at the same byte, the text is cut into groups. Most groups hold one
token of each, so the two lists of token ends run in step for long stretches, at a fixed shift
between their indices. Stretches are jumped by comparing slices of doubling length; only where the
lists fall out of step are tokens walked one by one, which sets the next shift.

Neither tokenizer has tokens that reach from a word into the white space after it. So words are
encoded and aligned once and kept, and a text is put together from its words.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window, functions as F

from riverkit.llm.bpe import byte_letters
from riverkit.llm.frames import settled
from riverkit.llm.words import slices, spread
from riverkit.session import ship_package, work_path

# Unicode's white space, as both tokenizers see it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# How byte-level vocabularies of this kind cut a text before they merge bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Aligned words, and characters in them, that a task keeps for later texts, about 150 MB.
KEPT_WORDS, KEPT_LETTERS = 400_000, 20_000_000

# Id pairs that are sent to the tasks at a time, about 70 MB; more are sent in several passes.
MAX_PAIRS = 4_000_000

# Counted pairs that a task holds before it passes them on.
HELD_PAIRS = 2_000_000

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def group_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """For two rising lists with the same last number: how many items of each lie up to every
    number that both hold."""
    first: list[int] = []
    second: list[int] = []
    i = j = 0
    while i < len(a):
        step = 1
        while step:
            if a[i:i + step] == b[j:j + step]:
                many = min(step, len(a) - i)
                first += range(i + 1, i + many + 1)
                second += range(j + 1, j + many + 1)
                i, j = i + many, j + many
                if i == len(a):
                    return first, second
                step *= 2
            else:
                # Halving finds how far the stretch goes without comparing any item twice more.
                step //= 2
                while step:
                    if a[i:i + step] == b[j:j + step]:
                        first += range(i + 1, i + step + 1)
                        second += range(j + 1, j + step + 1)
                        i, j = i + step, j + step
                    step //= 2
        while a[i] != b[j]:
            if a[i] < b[j]:
                i += 1
            else:
                j += 1
        i, j = i + 1, j + 1
        first.append(i)
        second.append(j)
    return first, second


class Aligner:
    """Words with their groups of token ids, from a byte-level BPE file of the ``tokenizers``
    library (A), whose ids follow the order of its merges, and a BPE model of ``sentencepiece`` (B)."""

    def __init__(self, spec: str, model: bytes) -> None:
        to_byte = {x: i for i, x in enumerate(byte_letters())}
        content = json.loads(spec)
        special = {x["content"] for x in content["added_tokens"]}
        ranks = {bytes(map(to_byte.__getitem__, x)): i for x, i in content["model"]["vocab"].items() if x not in special}
        self.a = tiktoken.Encoding("A", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_size = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_size[list(ranks.values())] = list(map(len, ranks))
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(x[3:-1], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(pieces)
        ]
        self.b_size = np.array(list(map(len, self.b_bytes)), np.int64)
        # White space that some piece of B has after another character stays with the word before it.
        inside = re.compile(f"[^{SPACE}▁]([{SPACE}])")
        kept = re.escape("".join(sorted({x for piece in pieces for x in inside.findall(piece)})))
        tail = f"(?:[{kept}][{SPACE}]*[^{SPACE}]*)*" if kept else ""
        self.cut = re.compile(f"[{SPACE}]*[^{SPACE}]+{tail}|[{SPACE}]+")
        self.ends_open = re.compile(f"[{SPACE}]$")
        self.names = [list(map(str, range(len(x)))) for x in (self.a_size, self.b_size)]
        self.width = len(pieces)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.letters = 0
        self.groups: list[str] = []
        # Per word: tokens of A and B, groups, links, and whether B spells the word otherwise.
        self.sizes = np.empty((0, 5), np.int64)
        self.first_link, self.link_count = np.empty(0, np.int64), np.empty(0, np.int64)
        self.codes, self.times = np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ids of A and of B in a row, the number of B's for each word, and the words' bytes."""
        raw = [x.encode() for x in words]
        # The letter keeps B from adding its own blank to the word; its token is left out.
        found = self.b.encode(["x" + x for x in words], num_threads=1)
        count = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.int64, int(count.sum()))
        b = np.delete(flat, np.cumsum(count) - count)
        # A cuts before each word as it would in a text, so it reads them in one go.
        a = np.array(self.a.encode_ordinary("".join(words)), np.int64)
        return a, b, count - 1, np.fromiter(map(len, raw), np.int64, len(raw))

    def learn(self, words: list[str]) -> None:
        """Align the words not met so far."""
        if len(self.known) > KEPT_WORDS or self.letters > KEPT_LETTERS:
            self.forget()
        new = [x for x in dict.fromkeys(words) if x not in self.known]
        # A word of white space alone, or one that ends in it, would run into the next one.
        open_ended = [x for x in new if self.ends_open.search(x)]
        if open_ended:
            some = set(open_ended)
            new = [x for x in new if x not in some]
        for part in (new, *([x] for x in open_ended)):
            if part:
                self.align(part)

    def align(self, new: list[str]) -> None:
        a, b, n_b, size = self.encode(new)
        ends = np.cumsum(size)
        a_ends = np.cumsum(self.a_size[a])
        n_a = np.diff(np.searchsorted(a_ends, ends, "right"), prepend=0)
        of = np.repeat(np.arange(len(new)), n_b)
        wrong = np.bincount(of, self.b_size[b], len(new)) != size
        if not wrong.any() and b"".join(map(self.b_bytes.__getitem__, b.tolist())) != "".join(new).encode():
            each = np.split(b, np.cumsum(n_b)[:-1])
            wrong = np.array([
                b"".join(map(self.b_bytes.__getitem__, ids.tolist())) != x.encode() for ids, x in zip(each, new, strict=True)
            ])
        if wrong.any():
            if len(new) > 1:
                # Words that B spells otherwise have no tokens; the others are aligned without them.
                for part in ([x for x, bad in zip(new, wrong, strict=True) if not bad],
                             *([x] for x, bad in zip(new, wrong, strict=True) if bad)):
                    if part:
                        self.align(part)
                return
            a = b = a_ends = np.empty(0, np.int64)
            n_a = n_b = np.zeros(1, np.int64)
        b_ends = np.cumsum(self.b_size[b])
        i, j = (np.array([0, *x], np.int64) for x in group_ends(a_ends.tolist(), b_ends.tolist()))

        word_end = np.searchsorted(i, np.cumsum(n_a))
        word_start = np.concatenate(([0], word_end[:-1]))
        links = np.concatenate(([0], np.cumsum(np.diff(i) * np.diff(j))))
        self.sizes = np.concatenate((self.sizes, np.stack(
            (n_a, n_b, word_end - word_start, links[word_end] - links[word_start], wrong), axis=1
        )))
        a_text, b_text = (list(map(names.__getitem__, x.tolist())) for names, x in zip(self.names, (a, b), strict=True))
        i_list, j_list = i.tolist(), j.tolist()
        parts = [
            f"{a_text[p]}|{b_text[r]}" if q - p == s - r == 1 else ",".join(a_text[p:q]) + "|" + ",".join(b_text[r:s])
            for p, q, r, s in zip(i_list, i_list[1:], j_list, j_list[1:], strict=False)
        ]
        self.groups += [";".join(parts[p:q]) for p, q in zip(word_start.tolist(), word_end.tolist(), strict=True)]

        word, codes, times = self.word_links(a, b, i, j, word_end)
        count = np.bincount(word, minlength=len(new))
        self.first_link = np.append(self.first_link, np.cumsum(count) - count + len(self.codes))
        self.link_count = np.append(self.link_count, count)
        self.codes, self.times = np.append(self.codes, codes), np.append(self.times, times)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.letters += sum(map(len, new))

    def word_links(
        self, a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, word_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's different id pairs, as ``A id * width + B id``, and how often it links them.

        Equal ids of a group are counted before they are paired, so that a long group of few
        different tokens stays small.
        """
        if not len(a):
            return (np.empty(0, np.int64),) * 3
        group = np.arange(len(i) - 1)
        top = 1 << 32
        a_here, a_times = np.unique(np.repeat(group, np.diff(i)) * top + a, return_counts=True)
        b_here, b_times = np.unique(np.repeat(group, np.diff(j)) * top + b, return_counts=True)
        b_first = np.searchsorted(b_here, group * top)
        b_count = np.append(b_first[1:], len(b_here)) - b_first
        of = a_here // top
        left, right = np.repeat(np.arange(len(a_here)), b_count[of]), spread(b_first[of], b_count[of])
        codes = a_here[left] % top * self.width + b_here[right] % top
        word = np.searchsorted(word_end, of[left], "right")
        order = np.lexsort((codes, word))
        word, codes, times = word[order], codes[order], (a_times[left] * b_times[right])[order]
        first = np.flatnonzero(np.append(True, (np.diff(word) != 0) | (np.diff(codes) != 0)))
        return word[first], codes[first], np.add.reduceat(times, first)

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts' words, and the bounds of each text's words. A text that either
        tokenizer spells otherwise has none."""
        words: list[str] = []
        ends = [0]
        for text in texts:
            if text:
                words += self.cut.findall(" " + text)
            ends.append(len(words))
        self.learn(words)
        used = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        bounds = np.array(ends, np.int64)
        wrong = self.sizes[used, 4] > 0
        if wrong.any():
            text = np.repeat(np.arange(len(texts)), np.diff(bounds))
            good = ~np.isin(text, text[wrong])
            used, bounds = used[good], np.searchsorted(text[good], np.arange(len(texts) + 1))
        return used, bounds

    def text_links(self, used: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different id pairs of each text in a row, how often each links there, and the bounds of
        each text's pairs."""
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        word, often = np.unique(row * (len(self.groups) + 1) + used, return_counts=True)
        row, word = word // (len(self.groups) + 1), word % (len(self.groups) + 1)
        count = self.link_count[word]
        at = spread(self.first_link[word], count)
        top = len(self.a_size) * self.width
        pairs = np.repeat(row, count) * top + self.codes[at]
        order = np.argsort(pairs, kind="stable")
        pairs, times = pairs[order], (self.times[at] * np.repeat(often, count))[order]
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        if len(first):
            pairs, times = pairs[first], np.add.reduceat(times, first)
        return pairs % top, times, np.searchsorted(pairs, np.arange(len(bounds)) * top)


@lru_cache(maxsize=1)
def aligner(spec: str, model: bytes) -> Aligner:
    return Aligner(spec, model)


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes, counts = map(np.concatenate, zip(*parts, strict=True))
    different, at = np.unique(codes, return_inverse=True)
    return different, np.bincount(at, counts, len(different)).astype(np.int64)


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each id pair is linked, added up within the task."""
    held, size = [], 0
    for batch in batches:
        held.append(np.unique(np.frombuffer(b"".join(batch["pairs"].to_pylist()), np.int64), return_counts=True))
        size += len(held[-1][0])
        if size > HELD_PAIRS:
            held = [merged(held)]
            size = len(held[0][0])
            if size > HELD_PAIRS // 2:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, held.pop())), names=["code", "docs"])
                size = 0
    if held:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, merged(held))), names=["code", "docs"])


def _schema(docs: DataFrame, new: dict[str, str]) -> str:
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name not in new]
    return ", ".join([*kept, *[f"{name} {kind}" for name, kind in new.items()]])


def token_alignment(
    docs: DataFrame, text: str = "text", byte_path: str | None = None, piece_path: str | None = None,
    digest: bool = False, max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """The documents with the alignment of their tokens in two vocabularies in place of their text.

    A is a byte-level BPE and reads a blank and the text; B is a ``sentencepiece`` BPE and adds that
    blank itself. The paths default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder
    that the environment variable TOKENIZER_DIR names; they are read on the driver.

    New columns: ``n_a``, ``n_b`` (tokens), ``n_groups``, ``groups`` (such as ``12,7|5;8|90,3``: ids of A
    and B, in order), ``n_links`` (pairs of tokens that share a group), ``count_sum`` (over these links, in
    how many documents their two ids are linked) and ``n_best`` (links whose ids are linked in as many
    documents as any pair of that A id). With ``digest``, ``groups`` holds its SHA-256 instead, which
    keeps the result small. Null and empty texts, and those that B doesn't spell back byte by byte, have
    zeros and an empty ``groups``. Repeated rows count each. Columns of ``docs`` with the names of new
    ones are replaced.

    Texts are encoded once. Their id pairs are written to the shared folder, then counted, and at
    last looked up in the counts.
    """
    spark = docs.sparkSession
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_path or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = file.read()
    with open(piece_path or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    sources = spark.sparkContext.broadcast((spec, model))
    ship_package(spark)
    found = [*_COUNTS, "groups", "pairs", "times"]
    new = dict.fromkeys(_COUNTS, "long") | {"groups": "string"}
    rest = [x for x in docs.columns if x not in (text, *found, "n_best", "count_sum")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(*sources.value)
        for part in slices(batches, text):
            used, bounds = tool.read(part[text].to_pylist())
            sums = np.concatenate((np.zeros((1, 5), np.int64), np.cumsum(tool.sizes[used], axis=0)))
            each, cuts = used.tolist(), bounds.tolist()
            groups = [";".join(map(tool.groups.__getitem__, each[p:q])) for p, q in zip(cuts, cuts[1:], strict=False)]
            if digest:
                groups = [x and sha256(x.encode()).hexdigest() for x in groups]
            pairs, times, ends = tool.text_links(used, bounds)
            cuts = ends.tolist()
            links = [pa.array([x[p:q].tobytes() for p, q in zip(cuts, cuts[1:], strict=False)], pa.binary()) for x in (pairs, times)]
            counts = np.diff(sums[bounds], axis=0)
            yield pa.RecordBatch.from_arrays(
                [*map(part.column, rest), *[pa.array(counts[:, k]) for k in range(4)], pa.array(groups, pa.string()), *links],
                names=[*rest, *found],
            )

    path = work_path(spark, "alignment")
    plain = docs.select(*rest, text)
    schema = _schema(docs.select(rest), new | {"pairs": "binary", "times": "binary"})
    plain.mapInArrow(encode, schema).write.option("compression", "zstd").parquet(path)
    linked = spark.read.parquet(path)

    width = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    a_id = F.expr(f"code div {width}")
    pairs = linked.select("pairs").mapInArrow(count_pairs, "code long, docs long").groupBy("code").agg(F.sum("docs").alias("docs"))
    most = F.max("docs").over(Window.partitionBy(a_id))
    pairs = settled(pairs.select("code", "docs", (F.col("docs") == most).alias("best")))

    def look_up(table):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codes, counts, best = table.value
            for batch in batches:
                sizes = np.array([len(x) // 8 for x in batch["pairs"].to_pylist()], np.int64)
                own, times = (np.frombuffer(b"".join(batch[x].to_pylist()), np.int64) for x in ("pairs", "times"))
                at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
                times = np.where(codes[at] == own, times, 0)
                ends = np.concatenate(([0], np.cumsum(sizes)))
                sums = [np.diff(np.concatenate(([0], np.cumsum(times * x[at])))[ends]) for x in (best, counts)]
                columns = [x for x in batch.schema.names if x not in ("n_best", "count_sum")]
                yield pa.RecordBatch.from_arrays(
                    [*map(batch.column, columns), *[pa.array(x + batch[y].to_numpy()) for x, y in zip(sums, ("n_best", "count_sum"), strict=True)]],
                    names=[*columns, "n_best", "count_sum"],
                )
        return run

    # One row per id of A: as many as the vocabulary has, whatever the number of documents.
    cuts, held = [0], 0
    for a, n in pairs.groupBy(a_id.alias("a")).agg(F.count("*").alias("n")).orderBy("a").collect():
        if held and held + n > max_pairs:
            cuts.append(a)
            held = 0
        held += n
    none = F.lit(0).cast("long")
    result = linked.withColumns({"n_best": none, "count_sum": none})
    for k, start in enumerate(cuts if held else []):
        part = pairs.where(a_id >= start)
        if k + 1 < len(cuts):
            part = part.where(a_id < cuts[k + 1])
        counted = part.toArrow()
        codes, counts, best = (counted[x].to_numpy() for x in ("code", "docs", "best"))
        order = np.argsort(codes)
        table = spark.sparkContext.broadcast((codes[order], counts[order], best[order].astype(np.int64)))
        result = (settled(result) if k else result).mapInArrow(look_up(table), _schema(result, {"n_best": "long", "count_sum": "long"}))
    return result.drop("pairs", "times")
