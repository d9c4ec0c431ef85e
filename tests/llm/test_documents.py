"""The document operators against brute force, exact round trips and held-out labels, on small
tables with odd rows: nulls, empty and very long texts, ties, repeats, clashing column names."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riverkit.llm import (
    bpe, components, decontamination, exact_dedup, html_text, language, language_model, near_dedup, quality,
    sharding, toxicity,
)
from riverkit.session import shared_dir

SCHEMA = "doc_id long, text string, size string, score string, id string"
LETTERS = {"en": "the of and thing ing tion her", "de": "der und sch keit ung ein ß", "fr": "les eau que é è aux ment"}


def made_up_text(rng, lang="en", words=60):
    """Words joined from a few syllables, made up for the tests."""
    parts = LETTERS[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))


def table(spark, texts, schema=SCHEMA):
    """Documents numbered from 0, with extra columns named like those that operators add."""
    return spark.createDataFrame([(i, x, "size", "score", "id") for i, x in enumerate(texts)], schema)


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    rows = [made_up_text(rng, rng.choice([*LETTERS]), rng.randint(3, 200)) for _ in range(120)]
    rows += [None, "", " \n\t ", "word", "WORD", "two words", "x" * 50_000, "é" * 3000, *rows[:10], rows[3].upper()]
    for text in rows[20:40]:
        words = text.split()
        words[len(words) // 2] = "changed"
        rows.append(" ".join(words))
    return rows


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_exact_duplicates(spark, texts):
    for how in ({}, {"fingerprint": lambda body: F.length(body)}):  # the second one collides often
        found = by_id(exact_dedup.exact_duplicates(table(spark, texts), keep=F.max, **how))
        groups = {}
        for i, text in enumerate(texts):
            groups.setdefault(lower(text), []).append(i)
        for i, text in enumerate(texts):
            group = groups[lower(text)]
            assert tuple(found[i])[1:4] == (max(group), len(group), i == max(group))
            assert found[i].text_sha256 == hashlib.sha256(lower(text).encode()).hexdigest()
    kept = exact_dedup.without_exact_duplicates(table(spark, texts))
    assert kept.columns == table(spark, []).columns and kept.count() == len(groups)


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates(spark, texts):
    found = by_id(near_dedup.near_duplicates(table(spark, texts), size=3, percent=85))
    sets = [shingles(x, 3) for x in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if x == high else x for x in group]
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == list(zip(map(len, sets), group, strict=True))


def test_near_duplicates_around_a_hub(spark):
    """Every text is close to the original only, not to the others."""
    rng = random.Random(1)
    words = made_up_text(rng, words=400).split()
    rows = []
    for k in range(12):
        some = list(words)
        for i in range(8):
            some[(k * 8 + i) * 4] = f"new{k}-{i}"
        rows.append(" ".join(some))
    found = near_dedup.near_duplicates(table(spark, [*rows, " ".join(words)]), size=3, percent=85)
    assert {x.component_id for x in found.collect()} == {0}


def test_pairs_between_groups_that_share_a_passage(spark):
    """Every similar pair is proposed, and few of those that have only the passage in common."""
    rng = random.Random(5)
    passage = made_up_text(rng, words=100)
    rows = [f"{passage} {made_up_text(rng, words=rng.choice([2, 5, 9, 30, 40, 50]))}" for _ in range(90)]
    sets = [shingles(x, 3) for x in rows]
    pairs = {(a, b) for b in range(len(rows)) for a in range(b)}
    similar = {(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    docs = table(spark, rows).select(F.col("doc_id").alias("id"), "text")
    groups = docs.select("id", F.col("id").alias("component"))
    found = {tuple(x) for x in near_dedup.pairs_between_groups(groups, docs, 3, 85).collect()}
    assert similar and similar <= found
    assert len(found - similar) < len(pairs - similar) / 10


def test_connected_components(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(40)]
    edges = [*chain, *((100, x) for x in range(101, 130)), *((rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)), (5, 5)]
    root = {x: x for e in edges for x in e}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    linked = {x for a, b in edges if a != b for x in (a, b)}
    assert {x.id: x.component_id for x in found.collect()} == {x: root[x] for x in linked}


@pytest.mark.parametrize("shards", [1, 5])
def test_shards(spark, texts, shards):
    found = sharding.balanced_shards(table(spark, texts), shards).collect()
    assert sorted(x.doc_id for x in found) == list(range(len(texts)))
    size = [0] * shards
    for x in found:
        assert x.size == len((texts[x.doc_id] or "").encode()) + 1
        size[x.shard] += x.size
    for shard in range(shards):
        slots = sorted(x.slot for x in found if x.shard == shard)
        assert slots == list(range(len(slots)))
    assert max(size) - min(size) <= 2 * max(x.size for x in found)


def test_shards_are_close_to_even_where_rows_are_small(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab"), (F.col("id") % 50).cast("int")).alias("text"))
    size = [x.total for x in sharding.balanced_shards(rows, 8).groupBy("shard").agg(F.sum("size").alias("total")).collect()]
    assert len(size) == 8 and max(size) - min(size) < 0.01 * sum(size) / 8


def test_languages(spark):
    rng = random.Random(5)
    rows = [(i, made_up_text(rng, lang, 30), lang) for i in range(90) for lang in [[*LETTERS][i % 3]]]
    rows += [(90, None, "en"), (91, "12 + 3!", None), (92, "", "de"), (93, made_up_text(rng, "fr", 4000), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_languages(docs.where("doc_id < 60"))
    found = by_id(language.predict_languages(docs.withColumn("score", F.lit("old")), model))
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:90])
    assert [found[i].lang_pred for i in range(90, 94)] == ["und", "und", "und", "fr"]
    assert all(0 <= x.score <= 1 for x in found.values()) and found[91].score == 0
    nothing = language.train_languages(docs.limit(0))
    assert {x.lang_pred for x in language.predict_languages(docs, nothing).collect()} == {"und"}


def test_benchmark_matches(spark, texts):
    rng = random.Random(9)
    items = [made_up_text(rng, "fr", n) for n in (6, 12, 40)] + [None, "", "too short", "two words"]
    long = made_up_text(rng, words=3000).split()
    rows = [*texts, " ".join([*long[:900], items[2].upper().replace(" ", ", "), *long[900:]]), items[1], " ".join(items[2].split()[:20])]
    edited = items[2].split()
    edited[3] = "other"
    rows.append(" ".join(edited))
    bench = spark.createDataFrame([*enumerate(items), (2, items[2])], "item_id long, text string")
    found = {(x.doc_id, x.item_id) for x in decontamination.benchmark_matches(table(spark, rows), bench).collect()}

    def wanted(text):
        words = [x for x in re.split(r"[\W_]+", (text or "").lower()) if x]
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [wanted(x) for x in rows]
    assert found == {(i, k) for k, x in enumerate(items) for i, s in enumerate(sets) if wanted(x) and 100 * len(s & wanted(x)) >= 80 * len(wanted(x))}
    assert {(len(texts), 2), (len(rows) - 1, 2)} <= found
    assert decontamination.without_benchmarks(table(spark, rows), bench).count() == len(rows) - len({i for i, _ in found})


def test_bpe_equals_the_tokenizers_library(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(2)
    pieces = ["a", "th", " ", "  ", "\n", "'s", "'ll", "<|endoftext|>", "é", "12", "!", "　", "😀"]
    rows = [*texts, *("".join(rng.choices(pieces, k=30)) for _ in range(300))]
    own = Tokenizer.from_file(path)
    found = by_id(bpe.bpe_tokens(table(spark, rows), path=path))
    for i, text in enumerate(rows):
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == b"".join(x.to_bytes(4, "little") for x in ids)
        assert found[i].n_tokens == len(ids) and found[i].decoded == (text or "") and found[i].size == "size"


def test_perplexity_scores(spark, texts):
    docs = table(spark, texts)
    found = by_id(language_model.perplexity_scores(docs, docs.where("doc_id % 5 > 0")))
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", lower(x)), None] for x in texts]
    count = Counter(w for i, x in enumerate(tokens) if i % 5 for w in x)
    total = sum(count.values())
    for i, x in enumerate(tokens):
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in x)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(x), sum(w in count for w in x), total)
        assert math.isclose(found[i].base_score, base, rel_tol=1e-9) and found[i].score < 0
    assert sum(x.score for x in found.values()) > sum(x.base_score for x in found.values())
    unknown = language_model.perplexity_scores(docs, docs.limit(0)).collect()
    assert len(unknown) == len(texts) and not any(x.n_known for x in unknown)


def test_rare_words_are_predicted_from_the_word_before(spark):
    """Every word is rarer than one token in 2,000, and each pair always goes together."""
    pairs = [f"left{i} right{i}" for i in range(1500)]
    docs = table(spark, [" ".join(pairs[i:i + 50]) for i in range(0, 1500, 50)] * 2)
    found = by_id(language_model.perplexity_scores(table(spark, ["left7 right7 left90 right90", "left7 right90 left90 right7"]), docs))
    assert found[0].score > found[1].score + 3


def test_word_pairs_take_little_disk(spark):
    """Nearly every pair of words is another one, and each used to be stored as a row of its own."""
    rng = random.Random(5)
    docs = table(spark, [" ".join(str(rng.randrange(3000)) for _ in range(2000)) for _ in range(100)])
    folder = shared_dir(spark).removeprefix("file://")

    def stored():
        return sum(os.path.getsize(os.path.join(at, x)) for at, _, names in os.walk(folder) for x in names)

    before = stored()
    assert len(language_model.perplexity_scores(docs, docs).collect()) == 100
    assert 0 < stored() - before < 20 * 200_000


def test_blocks_of_tokens_take_little_disk(spark):
    """Many different words, which used to be stored as whole numbers of 8 bytes with 4 for each count."""
    rng = random.Random(6)
    texts = table(spark, [" ".join(str(rng.randrange(50_000)) for _ in range(1000)) for _ in range(200)]).coalesce(1)
    folder = shared_dir(spark).removeprefix("file://")

    def stored():
        return sum(os.path.getsize(os.path.join(at, x)) for at, _, names in os.walk(folder) for x in names)

    before = stored()
    blocks = language_model.token_blocks(texts.select(F.col("doc_id").alias("id"), "text", F.lit(True).alias("learn"), F.lit(True).alias("wanted")))
    assert blocks.agg(F.sum("size")).first()[0] == 200 * 1001
    assert 0 < stored() - before < 4.5 * 200_000


def test_scores_do_not_depend_on_blocks_and_buckets(spark, texts, monkeypatch):
    docs = table(spark, texts)
    whole = by_id(language_model.perplexity_scores(docs.coalesce(1), docs.where("doc_id % 5 > 0")))
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", 1000)
    parts = by_id(language_model.perplexity_scores(docs.repartition(5), F.col("doc_id") % 5 > 0))
    assert len(parts) == len(whole) == len(texts)
    for i, x in whole.items():
        assert (parts[i].n_tokens, parts[i].n_known, parts[i].train_tokens) == (x.n_tokens, x.n_known, x.train_tokens)
        assert math.isclose(parts[i].base_score, x.base_score, rel_tol=1e-9)
        assert math.isclose(parts[i].score, x.score, rel_tol=0.02)  # seatings are sampled anew


def test_word_model_is_a_distribution(spark, texts):
    import numpy as np

    pairs, words, parent, discount = language_model.train(table(spark, texts).select("text"))
    own = by_id(words, "word")
    chance = parent.chance[0] + sum(parent.of(np.array([x.guests]))[0] for x in own.values())
    seated = Counter()
    for x in pairs.collect():
        seated[x.above] += x.n - discount * x.tables
    total = [(seated[k] + (language_model.STRENGTH + discount * x.own) * chance) / (language_model.STRENGTH + x.n) for k, x in own.items()]
    assert len(seated) == len(own) and np.allclose(total, 1, atol=1e-6)
    count, words = np.array([0, 1, 2, 9]), np.array([0, 50, 10, 2])
    chance = language_model.word_probabilities(count, words, 0.5, np.random.default_rng(0))
    assert math.isclose(chance[0] + (chance * words).sum(), 1, rel_tol=1e-6)


def test_toxicity(spark):
    """The insults are made-up marks that go with the label."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(400):
        words = made_up_text(rng, words=40).split()
        if i % 4 == 0:
            words[5:5] = rng.sample(["zork", "blurg", "frump"], 2)
        rows.append(" ".join(words))
        labels.append((i, int(i % 4 == 0)))
    docs = table(spark, [*rows, None, "", "ZORK"])
    marks = spark.createDataFrame([*labels[:300], (9999, 1), (350, None)], "doc_id long, toxic int")
    found = by_id(toxicity.toxicity_scores(docs, marks))
    assert all((found[i].score >= 0.5) == bool(toxic) for i, toxic in labels[300:])
    assert found[402].score >= 0.5 and set(found[402].evidence) <= set(range(0, 300, 4))
    assert found[400].score == found[401].score < 0.5
    assert {x.score for x in toxicity.toxicity_scores(docs, marks.limit(0)).collect()} == {0.0}
    assert {x.score for x in toxicity.toxicity_scores(docs, marks.where("toxic = 1")).collect()} == {1.0}


def test_toxicity_of_texts_with_rare_insults(spark):
    """Each made-up insult is in two examples only, too few to tell from chance."""
    rng = random.Random(8)
    rows = [made_up_text(rng, words=12) + (f" zork{i // 8} blurg{i // 8}" if i % 4 == 0 else "") for i in range(200)]
    docs = table(spark, [*rows, *(f"zork{k} blurg{k}" for k in range(25))])
    found = by_id(toxicity.toxicity_scores(docs, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")))
    for k in range(25):
        assert found[200 + k].score > 0.5 and set(found[200 + k].evidence) == {8 * k, 8 * k + 4}


def test_nearest_examples_equal_brute_force(spark):
    import numpy as np

    rng = random.Random(9)
    docs = table(spark, [made_up_text(rng, words=rng.randint(2, 60)) for _ in range(300)])
    vectors, terms = toxicity.read_examples(docs.select(F.col("doc_id").alias("id"), "text", (F.col("doc_id") % 3 == 0).cast("long").alias("toxic")))
    index = toxicity.build_index(vectors, terms, np.ones(len(terms)))
    full = np.zeros((300, len(terms)))
    full[vectors.owner, vectors.term] = 1 + np.log(vectors.count)
    full /= np.linalg.norm(full, axis=1)[:, None]
    row, term = np.nonzero(full[:80])
    found, cosine = toxicity.nearest(index, row, term, full[row, term], 80)
    assert np.allclose(cosine, -np.sort(-full[:80] @ full.T, axis=1)[:, :toxicity.NEIGHBOURS], atol=1e-6)
    assert (index.ids[found[:, 0]] == np.arange(80)).all()


def test_weights_and_calibration_are_chosen_on_held_back_examples():
    import numpy as np

    rng = np.random.default_rng(1)
    votes = rng.random(4000)
    labels = (rng.random(4000) < 1 / (1 + np.exp(-(6 * votes - 4)))).astype(int)
    curve, loss = toxicity.calibrate(votes, labels)
    assert abs(curve[0] - 6) < 1 and abs(curve[1] + 4) < 0.7 and loss < toxicity.calibrate(rng.permutation(votes), labels)[1]


def prose(rng, words=80):
    """Made-up sentences with frequent short words."""
    text = [rng.choice(["the", "and", "of", "in", "to"]) if k % 3 == 0 else made_up_text(rng, words=1) for k in range(words)]
    return " ".join(x + "." * (k % 9 == 8) for k, x in enumerate(text)) + "."


def test_quality(spark):
    """Made-up poor texts of several kinds, one of which no labeller of symbols or capitals sees."""
    rng = random.Random(6)
    good = [prose(rng) for _ in range(300)]
    bad = [" ".join(x + "###" for x in prose(rng, 40).split()) for _ in range(15)]
    bad += [prose(rng, 40).upper() for _ in range(15)] + ["same " * 50 + "word " * 50] * 15
    bad += [", ".join(made_up_text(rng, words=60).split()) for _ in range(15)]
    bad += ["\n".join(["Home | About | Contact | Imprint | Search | Help"] * 8)] * 15 + ["a"] * 3
    found = by_id(quality.quality_scores(table(spark, [*good, *bad, None, " "])))
    assert not [(i, found[i]) for i in range(len(good)) if not found[i].kept]
    assert not [i for i in range(len(good), len(found)) if found[i].kept]
    assert quality.quality_scores(table(spark, [])).count() == 0


def test_accuracies_of_labellers_are_found_without_labels():
    """Votes drawn with known accuracies; half of the bad texts are of either kind."""
    import numpy as np

    rng = np.random.default_rng(5)
    kind = rng.choice([0, 1, 2], 60_000, p=[0.8, 0.1, 0.1])
    chance = np.array([[0.002, 0.004, 0.003, 0.001], [0.9, 0.8, 0.1, 0.2], [0.1, 0.2, 0.85, 0.7]])[kind]
    said = np.where(rng.random(chance.shape) < 0.2, -1, rng.random(chance.shape) >= chance)
    patterns, count = np.unique(said, axis=0, return_counts=True)
    good, (on_good, on_bad) = quality.estimate(patterns, count)
    assert np.allclose(on_good, [0.002, 0.004, 0.003, 0.001], atol=0.01)
    assert np.allclose(on_bad, [0.5, 0.5, 0.475, 0.45], atol=0.06)
    known = {tuple(p): g for p, g in zip(patterns.tolist(), good, strict=True)}
    assert np.mean([(known[tuple(x)] > 0.5) == (k == 0) for x, k in zip(said.tolist(), kind, strict=True)]) > 0.97


PAGE = """<!DOCTYPE html><html><head><title>t</title><script>var t="</p>"</script></head><body class="page">
<nav><a href=/>Home {n}</a></nav><!-- <p>no</p> --><div class="ad">Buy {n}</div>{body}
<p>All rights reserved</p><div id=comments><p>reader {n}</p></div><footer>&copy; {n}</footer></body></html>"""


def test_page_texts(spark):
    rows = []
    for n in range(12):
        rows.append((n, f"https://www.site.example/{n}", PAGE.format(n=n, body=f"<p>Text <b>{n}</b> &amp;\n more<br>here<p>x &lt; {n} a < b")))
    rows += [
        (20, "http://other.example/", "<article><h1>Head</h1><p>One</p><div class='share-box'>Share</div></article><p>after"),
        (21, None, None), (22, "no address", ""), (23, "http://other.example/b", "plain text"),
        *((30 + n, "http://copies.example/", "<body><p>same text</body>") for n in range(6)),
    ]
    found = by_id(html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    for n in range(12):
        assert found[n].text == f"Text {n} & more here\n\nx < {n} a < b"
    assert [found[n].text for n in (20, 21, 22, 23)] == ["Head\n\nOne", "", "", "plain text"]
    assert {found[30 + n].text for n in range(6)} == {"same text"}


def texts_of(spark, sources, host="one.example"):
    rows = [(n, f"http://{host}/{n}", x) for n, x in enumerate(sources)]
    found = by_id(html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    return [found[n].text for n in range(len(sources))]


def test_articles_in_doubtful_surroundings(spark):
    story = "<h1>Head</h1><p>" + "A long story. " * 20 + "</p>"
    want = "Head\n\n" + " ".join(["A long story."] * 20)
    assert texts_of(spark, [
        f"<div class='with-sidebar'><article>{story}</article><div class=sidebar>Links</div></div>",
        f"<body><form action=/><nav>Menu</nav><div>{story}</div></form><footer>F</footer></body>",
        f"<div id='search-results'>{story}</div>",
        f"<p class='cookie-notice'>We use cookies<p>{story}<span class='ad'>Buy</span><li class=share>Share",
        f"<aside><article>Read this too</article></aside><main>{story}</main>",
    ]) == [want] * 5


def test_boilerplate_of_some_pages(spark):
    """Every third page has an offer of two parts, twice; nothing names it."""
    offer = "<div class=x><p>Special offer</p><p>Only today</p></div>"
    pages = [f"<body><h1>Site</h1>{offer * (n % 3 == 0)}<div class=y><p>Story {n}</p></div>{offer * (n % 3 == 0)}</body>" for n in range(30)]
    assert texts_of(spark, pages) == [f"Story {n}" for n in range(30)]


def test_tokens_in_no_fixed_order_are_no_template(spark):
    """Two words that change places are on every other page."""
    pages = [f"<body><p>Story {n}</p>" + "".join(f"<p>{x}</p>" for x in (["red", "blue"][::1 if n % 4 else -1] if n % 2 == 0 else [])) for n in range(24)]
    found = texts_of(spark, pages)
    assert found[0] == "Story 0\n\nblue\n\nred" and found[1] == "Story 1" and found[2] == "Story 2\n\nred\n\nblue"


def test_empty_tables(spark):
    docs = table(spark, [])
    for found in (
        exact_dedup.exact_duplicates(docs), near_dedup.near_duplicates(docs), sharding.balanced_shards(docs),
        bpe.bpe_tokens(docs), language_model.perplexity_scores(docs, docs),
        toxicity.toxicity_scores(docs, docs.select("doc_id", F.lit(1).alias("toxic"))),
    ):
        assert found.count() == 0


def test_long_words_are_merged_like_short_ones():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = bpe.Vocabulary(file.read())
    rng = random.Random(1)
    words = ["a" * 5000, "ab" * 3000, "é" * 3001, "".join(rng.choices("thein", k=200_000)), "=" * 2049]
    expected = [x.ids for x in Tokenizer.from_file(path).encode_batch(words, add_special_tokens=False)]
    assert [x.tolist() for x in vocabulary.encode(words)] == expected


def test_groups_of_equal_texts_stay_in_one_shard(spark):
    """A thousand groups, each under 1 % of a shard, and many cuts that would fall inside one."""
    docs = spark.range(0, 12_000).selectExpr("id AS doc_id", "repeat(concat('text ', id % 1000), 3) AS text")
    found = sharding.balanced_shards(docs, 8)
    assert found.groupBy("text").agg(F.countDistinct("shard").alias("n")).where("n > 1").isEmpty()
    sizes = [x[1] for x in found.groupBy("shard").agg(F.sum("size")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.05 * min(sizes)
