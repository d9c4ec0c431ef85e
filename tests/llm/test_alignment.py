"""Token alignment against whole texts encoded at once and aligned by sets of byte offsets."""

import os
import random
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from riverkit.llm import alignment
from riverkit.llm.bpe import byte_letters

TEXTS = [
    "The quick brown fox jumps over unbelievably lazy dogs.", "The quick brown fox", "The quick brown fox", "", None, " ", "   a  b   ",
    "tabs\tand\r\nlines \n\n  indented();\r\n\r\n x", "naïve café 東京都 🙂🙂 ﬁ", "a▁b", "<|endoftext|> <s> </s> <0x41>", "1234567890 3.14159",
    "\n", "a\u00a0b\u3000c\u2028d \x1c!\x1f e\x85f", "zzzzqqqqxxxx" * 40, "don't we'll I'M", "x\x00y", "!" * 70 + " " * 70 + "end ",
]


def expected(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    to_byte = {x: i for i, x in enumerate(byte_letters())}
    groups = []
    for text in texts:
        raw = (" " + (text or "")).encode()
        x, y = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        x_bytes = [bytes(to_byte[c] for c in a.id_to_token(i)) for i in x]
        y_bytes = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in y]
        if not text or b"".join(x_bytes) != raw or b"".join(y_bytes) != raw:
            groups.append([])
            continue
        ends = [[sum(map(len, z[:k + 1])) for k in range(len(z))] for z in (x_bytes, y_bytes)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups.append([
            tuple([i for i, e in zip(ids, end, strict=True) if low < e <= high] for ids, end in zip((x, y), ends, strict=True))
            for low, high in zip([0, *cuts], cuts)
        ])
    docs = Counter()
    for text in groups:
        docs.update({(i, j) for p, q in text for i in p for j in q})
    best = defaultdict(int)
    for (i, _), n in docs.items():
        best[i] = max(best[i], n)
    rows = []
    for text in groups:
        links = [(i, j) for p, q in text for i in p for j in q]
        written = ";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in text)
        rows.append((
            sum(len(p) for p, _ in text), sum(len(q) for _, q in text), len(text), len(links), written,
            sum(docs[x] == best[x[0]] for x in links), sum(docs[x] for x in links),
        ))
    return rows


def aligned(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").selectExpr("*", "'old' AS groups")
    rows = alignment.token_alignment(docs.repartition(3), **options).orderBy("id").collect()
    return [(x.n_a, x.n_b, x.n_groups, x.n_links, x.groups, x.n_best, x.count_sum) for x in rows]


def test_alignment_equals_whole_texts(spark):
    assert aligned(spark, TEXTS) == expected(TEXTS)


def test_pairs_sent_in_several_passes(spark):
    assert aligned(spark, TEXTS, max_pairs=20) == expected(TEXTS)


def test_made_up_strings(spark):
    random.seed(11)
    letters = "ab e\n\r\t ;)}.,'0019é▁東 "
    texts = ["".join(random.choices(letters, k=random.randint(1, 60))) for _ in range(400)]
    assert aligned(spark, texts) == expected(texts)


def test_no_documents(spark):
    assert aligned(spark, [None]) == [(0, 0, 0, 0, "", 0, 0)]
    assert alignment.token_alignment(spark.createDataFrame([], "text string")).count() == 0


def test_group_ends_of_lists_in_and_out_of_step():
    random.seed(2)
    for _ in range(300):
        common = sorted(random.sample(range(1, 60), random.randint(0, 30))) + [60]
        a, b = (sorted({*common, *random.sample(range(1, 60), random.randint(0, 9))}) for _ in range(2))
        cuts = sorted(set(a) & set(b))
        assert alignment.group_ends(a, b) == ([a.index(x) + 1 for x in cuts], [b.index(x) + 1 for x in cuts])
