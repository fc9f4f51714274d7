"""Language of whole texts: averaged embeddings of hashed subwords under a linear softmax.

A text's subwords are its runs of 2, 3 and 4 bytes, with letters lowered and ASCII
characters that are no letters taken as a blank. Each run hashes to one of ``BUCKETS``
embeddings; their mean, times one weight vector per language, gives the scores. Embeddings
and weights are trained together by stochastic gradient descent on a bounded sample, whose
rows reach the driver as bucket counts. A fifth of the sample sets the temperature that
makes scores true probabilities, and the probability under which a prediction is rejected:
less than even, and less than all but a given share of the right predictions have.

Both layers are linear, so workers get their product: one row of scores per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windfleet.llm.samples import per_label_sample
from windfleet.llm.words import chunks
from windfleet.session import ship_package

BUCKETS, DIMENSIONS = 1 << 15, 16
LENGTHS = (2, 3, 4)
UNKNOWN = "und"

_CLASS = np.full(256, 32, dtype=np.uint32)
_CLASS[97:123] = np.arange(97, 123)
_CLASS[65:91] = np.arange(97, 123)
_CLASS[128:] = np.arange(128, 256)


class LanguageModel(NamedTuple):
    languages: list[str]
    scores: np.ndarray  # a row per bucket, a column per language; divided by the temperature
    least: float  # predictions less probable than this are rejected


def subwords(raw: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run length: the bucket at every byte, and whether a whole run starts there."""
    letters = _CLASS[raw]
    last = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(raw))
    hashed, blank = letters * np.uint32(1), letters == 32
    for length in range(2, max(LENGTHS) + 1):
        step = np.full(len(raw), 32, dtype=np.uint32)
        step[: len(raw) - length + 1] = letters[length - 1 :]
        hashed = hashed * np.uint32(0x01000193) ^ step
        blank = blank & (step == 32)
        if length in LENGTHS:
            bucket = (hashed * np.uint32(0x9E3779B1)) >> np.uint32(17)
            yield bucket, (last >= length) & ~blank


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, raw, bounds in chunks(batch.column("text")):
            found = list(subwords(raw, bounds))
            buckets, counts = [], []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                own = np.bincount(np.concatenate([k[a:b][ok[a:b]] for k, ok in found]), minlength=BUCKETS)
                at = np.flatnonzero(own)
                buckets.append(at.astype(np.uint16).tobytes())
                counts.append(own[at].astype(np.float32).tobytes())
            label = batch.column("label").slice(rows.start, len(buckets))
            yield pa.RecordBatch.from_arrays([label, pa.array(buckets, pa.binary()), pa.array(counts, pa.binary())], names=["label", "buckets", "counts"])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[tuple[str, np.ndarray, np.ndarray]], epochs: int, rate: float, lost: float) -> LanguageModel:
    """Fit on ``(language, buckets, counts)`` rows; ``lost`` is the share of right predictions that may be rejected."""
    texts = [t for t in texts if len(t[1])]
    languages = sorted({t[0] for t in texts})
    rng = np.random.default_rng(7)
    rng.shuffle(texts)
    held = texts[: len(texts) // 5] if len(texts) >= 50 else texts
    fitted = texts[len(texts) // 5 :] if len(texts) >= 50 else texts
    embeddings = np.zeros((BUCKETS, DIMENSIONS), dtype=np.float32)
    weights = rng.normal(0, 1, (DIMENSIONS, len(languages))).astype(np.float32)
    steps, step = epochs * len(fitted), 0
    for _ in range(epochs):
        for i in rng.permutation(len(fitted)):
            language, buckets, counts = fitted[i]
            share = counts / counts.sum()
            mean = share @ embeddings[buckets]
            error = _softmax(mean @ weights)
            error[languages.index(language)] -= 1
            now = rate * (1 - step / steps)
            # Shares are small; scaling by their number gives every subword a step of its own.
            embeddings[buckets] -= (now * len(share) ** 0.5) * share[:, None] * (weights @ error)[None, :]
            weights -= now * np.outer(mean, error)
            step += 1
    scores = embeddings @ weights
    if not held:
        return LanguageModel(languages, scores, 1.0)
    logits = np.array([counts / counts.sum() @ scores[buckets] for _, buckets, counts in held])
    truth = np.array([languages.index(t[0]) for t in held])
    rows = np.arange(len(held))
    losses = {t: -np.log(_softmax(logits / t)[rows, truth] + 1e-12).mean() for t in np.geomspace(0.05, 20, 61)}
    heat = min(losses, key=losses.get)
    chance = _softmax(logits / heat)
    # Wrong labels lower all probabilities, so what right predictions reach bounds the limit, too.
    right = chance.max(axis=1)[chance.argmax(axis=1) == truth]
    least = min(0.5, np.quantile(right, lost, method="lower")) if len(right) else 0.0
    return LanguageModel(languages, (scores / heat).astype(np.float32), float(least))


def fit_languages(examples: DataFrame, each: int = 600, epochs: int = 5, rate: float = 0.5, lost: float = 0.001) -> LanguageModel:
    """Train on ``examples(doc_id, text, lang)``: up to about ``each`` texts of every language.

    Rows with a null language are left out. Without examples the model knows no language.
    """
    ship_package(examples.sparkSession)
    rows = examples.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("label"))
    sample = per_label_sample(rows, "label", each).select("text", "label")
    counted = sample.mapInArrow(_counts, "label string, buckets binary, counts binary").toArrow()
    texts = [
        (row["label"], np.frombuffer(row["buckets"], np.uint16), np.frombuffer(row["counts"], np.float32))
        for row in counted.to_pylist()
    ]
    return train(sorted(texts, key=lambda t: (t[0], t[1].tobytes())), epochs, rate, lost)


def predict(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Each text's language and its probability; `und` and 0 for texts without a letter."""
    found, chances = [], []
    padded = np.vstack([model.scores, np.zeros((1, len(model.languages)), np.float32)])
    for rows, raw, bounds in chunks(texts):
        total = np.zeros((len(bounds) - 1, len(model.languages)), dtype=np.float64)
        number = np.zeros(len(bounds) - 1, dtype=np.int64)
        full = np.flatnonzero(np.diff(bounds))
        if len(full) and model.languages:
            for bucket, whole in subwords(raw, bounds):
                scores = np.take(padded, np.where(whole, bucket, BUCKETS), axis=0)
                total[full] += np.add.reduceat(scores, bounds[full], axis=0)
                number[full] += np.add.reduceat(whole, bounds[full], dtype=np.int64)
            chance = _softmax(total / np.maximum(number, 1)[:, None])
        letters = np.r_[0, np.cumsum((_CLASS[raw] != 32) & (raw < 128))]
        plain = letters[bounds[1:]] > letters[bounds[:-1]]
        for i, text_has_ascii_letter in enumerate(plain):
            lettered = text_has_ascii_letter or any(map(str.isalpha, texts[rows.start + i].as_py() or ""))
            known = lettered and bool(model.languages)
            found.append(model.languages[int(chance[i].argmax())] if known else UNKNOWN)
            chances.append(float(chance[i].max()) if known else 0.0)
    return found, np.array(chances)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_accepted``.

    A text that is null or has no letter is `und`, scores 0 and is rejected, as is a
    prediction that is less probable than the model's limit. Columns of these three names
    are replaced; all others pass through.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "lang_score", "lang_accepted")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("struct<lang_pred:string,lang_score:double,lang_accepted:boolean>")
    def language(texts: pa.Array) -> pa.Array:
        known = LanguageModel(*shared.value)
        languages, chances = predict(texts, known)
        accepted = (np.array(languages) != UNKNOWN) & (chances >= known.least)
        columns = [pa.array(languages, pa.string()), pa.array(chances, pa.float64()), pa.array(accepted, pa.bool_())]
        return pa.StructArray.from_arrays(columns, names=["lang_pred", "lang_score", "lang_accepted"])

    rows = docs.select(F.struct("*").alias("row"), language(F.col("text").cast("string")).alias("language"))
    return rows.select("row.*", "language.*")
