"""Language identification with error-correcting output codes.

Each language has a codeword of bits.  One binary classifier for each bit, a log-odds table over hashed character
n-grams, says how strongly a text speaks for a one.  A text gets the language whose codeword loses least against
these votes, so a few wrong classifiers do no harm; where a second codeword is about as near, it is ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: n-grams of so many bytes of UTF-8, hashed together into BUCKETS.
SIZES = (2, 3, 4)
BUCKETS = 2 ** 16
#: Documents of each language that the classifiers learn from, about.
SAMPLE_PER_LANGUAGE = 1000
UNKNOWN = "und"
#: Scores below this leave the language open.
AMBIGUOUS_BELOW = 0.5
#: Weight of a vote: how fast the loss of a wrong bit grows.
SHARPNESS = 0.5

_NOT_LETTERS = regex.compile(r"\P{L}+")


class LanguageModel(NamedTuple):
    languages: Sequence[str]
    codewords: np.ndarray  # languages x bits, of -1 and 1
    weights: np.ndarray  # BUCKETS x bits


def ngram_buckets(text: str) -> np.ndarray:
    """Buckets of the n-grams of a text's words in lower case; empty where it has no letter."""
    letters = _NOT_LETTERS.sub(" ", text.lower()).strip()
    if not letters:
        return np.empty(0, np.int64)
    data = np.frombuffer(f" {letters} ".encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    found, grams = [], data
    for size in range(2, max(SIZES) + 1):
        if len(grams) < 2:
            break
        grams = grams[:-1] * np.uint32(257) + data[size - 1:]
        if size in SIZES:
            found.append(((grams + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(16))
    return np.concatenate(found)


def codewords(n: int) -> np.ndarray:
    """A row of -1 and 1 for each of ``n`` languages, any two rows differing in about half of the bits."""
    if n <= 6:  # every way to part the languages in two
        parts = np.arange(1, max(2, 2 ** (n - 1)))
        return np.where((parts[None, :] >> np.arange(n)[:, None]) & 1, 1, -1)
    draws = np.random.default_rng(11).permuted(np.tile(np.arange(n) % 2 * 2 - 1, (64, 1)), axis=1)
    return draws.T


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch.filter(pc.equal(batch["lang"], language))["text"]
            counts = np.zeros(BUCKETS)
            for text in texts:
                counts += np.log1p(np.bincount(ngram_buckets(text.as_py()), minlength=BUCKETS))
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": pa.repeat(language, len(used)), "bucket": used, "n": counts[used]})


def learn_languages(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                    sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit the bit classifiers on about ``sample`` documents of each language, picked by a hash of their id.

    Rows without a text or language teach nothing; a language whose sample has no letter is not learned.
    """
    rows = labelled.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        "text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(2 ** 31))
    chosen = F.lit(False)
    for language, n in sizes.items():
        chosen = chosen | ((F.col("lang") == language) & (draw < int(2 ** 31 * min(1.0, sample / n))))
    counts = (rows.where(chosen).select("lang", "text").mapInArrow(_count_batches, "lang string, bucket long, n double")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    languages = sorted(counts["lang"].unique())
    share = np.zeros((len(languages), BUCKETS))
    for k, language in enumerate(languages):
        own = counts[counts["lang"] == language]
        share[k, own["bucket"]] = own["n"]
    share = (share + 0.5) / (share.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)
    codes = codewords(len(languages))
    ones = (codes > 0).astype(float)
    mean = lambda side: (side.T @ share) / np.maximum(side.sum(axis=0), 1)[:, None]
    weights = (np.log(mean(ones) + 1e-12) - np.log(mean(1 - ones) + 1e-12)).T if len(languages) > 1 else np.ones((BUCKETS, 1))
    return LanguageModel(languages, codes, weights.astype(np.float32))


def decode(votes: np.ndarray, codes: np.ndarray) -> tuple[int, float]:
    """The codeword with the least loss against the votes, and how clearly it is ahead (0 to 1)."""
    loss = np.logaddexp(0, -SHARPNESS * codes * votes).sum(axis=1)
    odds = np.exp(loss.min() - loss)
    return int(loss.argmin()), float(1 / odds.sum())


def _predictor(model: LanguageModel):
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            languages, scores = [], []
            for text in texts:
                buckets = ngram_buckets(text.as_py() or "")
                if not len(buckets) or not model.languages:
                    languages.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                votes = np.zeros(model.weights.shape[1])
                for at in range(0, len(buckets), 2 ** 16):
                    votes += model.weights[buckets[at:at + 2 ** 16]].sum(axis=0, dtype=np.float64)
                # Evidence adds up over a text, but neighbouring n-grams repeat much of it.
                best, score = decode(votes / len(buckets) ** 0.5, model.codewords)
                languages.append(model.languages[best])
                scores.append(score)
            yield pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])
    return predict


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for each text.

    Null texts and texts without a letter are ``und`` with score 0, as is every text of an empty model.
    """
    return F.arrow_udf(_predictor(model), "struct<lang:string,score:double>")(text)
