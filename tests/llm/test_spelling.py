"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest

from riverkit.llm import spelling


def near(a, b):
    """Whether one insertion, deletion or replacement turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts, ratio=2):
    rows = {}
    form = {}
    for word, n in counts.items():
        others = [x for x in counts if near(word, x)]
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= ratio * n else None
        rows[word] = [form[word], word, n, len(others), counts[best] if form[word] else None]
    for word, row in rows.items():
        while form[row[1]]:
            row[1] = form[row[1]]
    return {(word, *row) for word, row in rows.items()}


def variants(spark, counts, **options):
    words = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)], "word string")
    return {tuple(x) for x in spelling.spelling_variants(words, **options).select(
        "word", "form", "root", "n", "n_near", "form_n").collect()}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    random.seed(5)
    counts = {"".join(random.choices("abé", k=random.randint(5, 7))): random.choice([3, 4, 6, 8, 16, 40]) for _ in range(300)}
    assert variants(spark, counts) == expected(counts)


def test_chains_runs_of_letters_and_equal_counts(spark):
    counts = {
        "colour": 64, "color": 30, "colors": 12, "colorss": 3,   # each points to the more frequent one
        "aaaaa": 3, "aaaaaa": 9,                                  # any of the letters may be the inserted one
        "house": 8, "mouse": 8, "louse": 4,                       # a tie goes to the first in order
        "x" * 3000: 3, "x" * 2999 + "y": 6, "straße": 5, "strase": 3,
    }
    got = variants(spark, counts)
    assert got == expected(counts)
    assert {x[:3] for x in got} >= {("colorss", "colors", "colour"), ("louse", "house", "house")}


def test_short_rare_and_missing_words_take_no_part(spark):
    words = spark.createDataFrame([(None,), ("",), ("abcd",), ("abcde",), ("abcde",)], "word string")
    assert spelling.spelling_variants(words).count() == 0
    assert spelling.spelling_variants(words.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(words, ratio=1)


def test_letter_runs_lower_only_a_to_z(spark):
    docs = spark.createDataFrame([(1, "Été-ÉTÉ don't x2y", "old"), (1, None, "old"), (2, "", "old")], "id long, text string, word string")
    assert sorted(x.word for x in spelling.letter_runs(docs).collect()) == sorted(["Été", "ÉtÉ", "don", "t", "x", "y"])
    assert [x.word for x in spelling.letter_runs(docs, least=3).collect()] == ["Été", "ÉtÉ", "don"]
