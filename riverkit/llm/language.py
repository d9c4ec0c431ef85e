"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from riverkit.llm.words import slices
from riverkit.session import ship_package

UNKNOWN = "und"
GRAM_SIZES = (1, 2, 3)
BUCKET_BITS = 15
SMOOTHING = 0.5

# Languages that one model may hold: its matrix then stays under 64 MB.
MAX_LANGUAGES = 500

GRAM_SLICE_BYTES = 1 << 19


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram of every text, and the bounds of each text's n-grams. Texts are
    lower-cased and put between blanks."""
    texts = [f" {x.lower()} " for x in texts]
    bounds = np.concatenate(([0], np.cumsum([len(x) for x in texts])))
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    ids = np.empty((len(codes), len(GRAM_SIZES)), np.int32)
    running = np.zeros(len(codes), np.uint32)
    for k in range(max(GRAM_SIZES)):
        running[:len(codes) - k] = (running[:len(codes) - k] + codes[k:] + 1) * np.uint32(0x9E3779B1)
        if k + 1 in GRAM_SIZES:
            ids[:, GRAM_SIZES.index(k + 1)] = (running ^ (running >> 15)) * np.uint32(0x85EBCA77) >> (32 - BUCKET_BITS)
            # An n-gram that reaches into the next text counts in a bucket without weight.
            for back in range(1, k + 1):
                ids[np.maximum(bounds[1:] - back, 0), GRAM_SIZES.index(k + 1)] = 1 << BUCKET_BITS
    return ids.ravel(), bounds * len(GRAM_SIZES)


def train_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities by bucket; the last row holds the log-priors.

    Tasks count n-grams on their own rows and Spark adds the counts up, so only sums of a size
    set by the number of languages and buckets reach the driver. Rows with a null language or
    text teach nothing.
    """
    ship_package(labelled.sparkSession)
    buckets = 1 << BUCKET_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for part in slices(batches, "text", GRAM_SLICE_BYTES):
            ids, bounds = grams(part["text"].to_pylist())
            names = np.array(part["lang"].to_pylist(), object)
            for name in set(names):
                rows = names == name
                total = seen.setdefault(name, np.zeros(buckets + 1, np.int64))
                mine = ids[np.repeat(rows, np.diff(bounds))]
                total[:buckets] += np.bincount(mine, minlength=buckets + 1)[:buckets]
                total[buckets] += rows.sum()
        for name, total in seen.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used])],
                names=["lang", "bucket", "n"],
            )

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    names = sorted(set(table["lang"].to_pylist()))
    if len(names) > MAX_LANGUAGES:
        raise ValueError(f"{lang} has {len(names)} values; a model holds at most {MAX_LANGUAGES}")
    column = np.searchsorted(names, table["lang"].to_pylist()) if names else []
    seen = np.zeros((buckets + 1, len(names)))
    seen[table["bucket"].to_numpy(), column] = table["n"].to_numpy()
    chance = seen + SMOOTHING
    chance[:buckets] /= chance[:buckets].sum(0)
    chance[buckets] /= chance[buckets].sum()
    return names, np.log(chance)


def predict_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text") -> DataFrame:
    """The documents with ``lang_pred``, ``score``, the posterior probability of that language, and ``fit``,
    the mean log-probability of the text's n-grams in it.

    The whole text counts. A null text, one without a letter, or a model without languages gives
    ``und`` and 0. Of languages with equal scores the first by name wins. Columns of ``docs``
    with the names of new ones are replaced.
    """
    ship_package(docs.sparkSession)
    names, logs = model
    shared = docs.sparkSession.sparkContext.broadcast(logs.astype(np.float32))
    docs = docs.drop("lang_pred", "score", "fit")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value.copy()
        prior = weights[-1].astype(float)
        weights[-1] = 0
        for part in slices(batches, text, GRAM_SLICE_BYTES):
            texts = [x or "" for x in part[text].to_pylist()]
            ids, bounds = grams(texts)
            total = np.stack([np.add.reduceat(w[ids], bounds[:-1], dtype=float) for w in weights.T], 1)
            fit = total / np.diff(bounds)[:, None]
            total += prior
            total = np.exp(total - total.max(1, keepdims=True))
            best = total.argmax(1)
            worded = [any(map(str.isalpha, x)) for x in texts]
            found = [names[k] if w else UNKNOWN for k, w in zip(best, worded, strict=True)]
            sure = np.where(worded, total.max(1) / total.sum(1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(found, pa.string()), pa.array(sure), pa.array(fit[np.arange(len(best)), best])],
                names=[*part.schema.names, "lang_pred", "score", "fit"],
            )

    if not names:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "fit": F.lit(0.0)})
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(score, ", ".join([*fields, "lang_pred string", "score double", "fit double"]))


def in_known_language(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents in a language that those with a ``lang`` teach, which also fills in a missing one.

    Others go: texts without a letter, and texts that fit their likeliest language worse than every
    text that is labelled with it. Other columns stay as they are, whatever their names.
    """
    model = train_languages(docs, text, lang)
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("known"), F.struct(*docs.columns).alias("row"))
    labelled = predict_languages(rows.where("known is not null").select("text", "known"), model)
    # One row per language. An equal text passes, however the sums are rounded.
    least = labelled.where("lang_pred = known").groupBy("lang_pred").agg((F.min("fit") - 1e-6).alias("least"))
    found = predict_languages(rows, model).where(F.col("lang_pred") != UNKNOWN).join(F.broadcast(least), "lang_pred", "left")
    named = F.coalesce("known", "lang_pred")
    return found.where("known is not null or fit >= least").select(
        *[named.alias(x) if x == lang else F.col(f"row.`{x}`") for x in docs.columns]
    )
