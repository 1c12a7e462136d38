"""Language identification from averaged subword embeddings and a linear softmax.

Byte 3- and 4-grams of the letters in a text hash to rows of an embedding
table; their mean goes through a linear layer.  The table and the layer are
trained together by stochastic gradient descent on a bounded sample of
labelled texts, and a temperature fitted on texts kept apart turns the
softmax into a probability on which rejection rests.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsift.llm.bytetext import text_bytes, text_slices
from shopsift.llm.tables import corpus_table

BUCKET_BITS = 16
GRAMS = (3, 4)
UNKNOWN = "und"


def _letters() -> np.ndarray:
    """a-z and bytes of other scripts as they are, A-Z in lower case, everything else a space."""
    table = np.full(256, 0x20, np.uint32)
    table[97:123] = table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


LETTERS = _letters()


def gram_buckets(data: np.ndarray) -> list[np.ndarray]:
    """For each gram length, the bucket of the gram that starts at each byte (n - 1 positions fewer than bytes)."""
    code = LETTERS[data]
    out, gram = [], code
    for k in range(1, max(GRAMS)):
        gram = gram[:-1] | code[k:] << np.uint32(8 * k) if len(gram) else gram
        if k + 1 in GRAMS:
            mixed = (gram ^ np.uint32(k)) * np.uint32(0x9E3779B1)
            out.append(((mixed ^ mixed >> np.uint32(15)) * np.uint32(0x85EBCA77)) >> np.uint32(32 - BUCKET_BITS))
    return out


@dataclass
class LanguageModel:
    """``weights`` holds each bucket's contribution to each language's logit: the embeddings times the linear layer."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    reject_below: float

    def logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(self.languages), len(offsets) - 1))
        counts = np.zeros(len(offsets) - 1)
        for n, bucket in zip(GRAMS, gram_buckets(data), strict=True):
            long = np.flatnonzero(np.diff(offsets) >= n)
            if not len(long):
                continue
            # Every other span of reduceat is what lies between the texts' last grams and the next text.
            edges = np.stack([offsets[long], offsets[long + 1] - n + 1], 1).ravel()
            counts[long] += edges[1::2] - edges[::2]
            edges = edges[:-1] if edges[-1] >= len(bucket) else edges
            for k, weights in enumerate(self.weights):
                sums[k, long] += np.add.reduceat(weights[bucket], edges, dtype=np.float64)[::2]
        return (sums / np.maximum(counts, 1) + self.bias[:, None]).T

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text, and its calibrated probability."""
        p = softmax(self.logits(data, offsets) / self.temperature)
        best = p.argmax(1)
        return best, p[np.arange(len(p)), best]


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _bags(texts: list[str], rng: np.random.Generator) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets and their shares, for each text and for a short random excerpt of it, so that short texts are learned too."""
    out = []
    for text in texts:
        words = text.split(" ")
        n = int(rng.integers(1, 25))
        at = int(rng.integers(0, max(1, len(words) - n)))
        for part in (text, " ".join(words[at:at + n])):
            found = gram_buckets(np.frombuffer(part.encode(), np.uint8))
            bucket, count = np.unique(np.concatenate(found), return_counts=True)
            out.append((bucket, (count / max(1, count.sum())).astype(np.float32)))
    return out


def train(texts: list[str], labels: list[str], dimensions: int = 16, epochs: int = 6, rate: float = 20.0,
          precision: float = 0.995, seed: int = 7) -> LanguageModel:
    """Trains on four fifths of the texts; the rest fit the temperature and the rejection threshold.

    The threshold is the lowest probability above which ``precision`` of the kept-apart predictions are right.
    """
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    truth = np.repeat([languages.index(x) for x in labels], 2)
    bags = _bags(texts, rng)
    apart = np.repeat(np.arange(len(texts)) % 5 == 4, 2) if len(texts) >= 50 else np.zeros(len(bags), bool)
    embed = rng.normal(0, 0.1, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    layer = np.zeros((dimensions, len(languages)), np.float32)
    layer += rng.normal(0, 0.1, layer.shape)
    bias = np.zeros(len(languages), np.float32)
    learn = np.flatnonzero(~apart)
    steps, step = epochs * len(learn), 0
    for _ in range(epochs):
        for i in rng.permutation(learn):
            bucket, share = bags[i]
            slow = 1 - step / steps
            step += 1
            mean = share @ embed[bucket]
            error = softmax((mean @ layer + bias)[None])[0]
            error[truth[i]] -= 1
            back = layer @ error
            layer -= np.float32(0.05 * slow) * np.outer(mean, error)
            bias -= np.float32(0.005 * slow) * error
            embed[bucket] -= np.float32(rate * slow) * np.outer(share, back)
    weights = np.ascontiguousarray((embed @ layer).T)
    held = np.flatnonzero(apart) if apart.any() else learn
    logits = np.array([weights[:, b] @ s + bias for b, s in (bags[i] for i in held)])
    truth = truth[held]
    loss = {t: -np.log(softmax(logits / t)[np.arange(len(held)), truth] + 1e-12).mean() for t in np.geomspace(0.2, 10, 40)}
    temperature = float(min(loss, key=loss.get))
    p = softmax(logits / temperature)
    order = np.argsort(-p.max(1), kind="stable")
    right = np.cumsum((p.argmax(1) == truth)[order]) / np.arange(1, len(held) + 1)
    good = np.flatnonzero(right >= precision)
    return LanguageModel(languages, weights, bias, temperature, float(p.max(1)[order][good[-1]]) if len(good) else 1.0)


def labelled_sample(docs: DataFrame, rows: int) -> tuple[list[str], list[str]]:
    """About ``rows`` whole training texts a language, chosen by a hash of the text."""
    known = docs.where("lang is not null and text is not null")
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return [], []
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, rows / n)).otherwise(share)
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sample = known.where(place < share).select("lang", "text").orderBy("text", "lang").collect()
    mixed = np.random.default_rng(3).permutation(len(sample))
    return [sample[i].text for i in mixed], [sample[i].lang for i in mixed]


def identify(docs: DataFrame, model: LanguageModel | None, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with the language of each whole ``text``.

    Adds ``lang_pred``, ``score`` (the calibrated probability) and ``accepted`` (the score reaches the rejection
    threshold).  A null text, one without any letter, or no model at all gives ``und`` with score 0, not accepted.
    """
    kept = docs.select(*keep, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"), "text")
    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(len(keep) + 1))
            known = np.asarray(batch.column(len(keep)).to_pylist(), bool) & (model is not None)
            score, names = np.zeros(len(batch)), np.full(len(batch), UNKNOWN, object)
            for i, j in text_slices(offsets) if model else ():
                best, score[i:j] = model.predict(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                names[i:j] = np.asarray(model.languages, object)[best]
            score[~known], names[~known] = 0, UNKNOWN
            accepted = known & (score >= model.reject_below) if model else known
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], pa.array(names, pa.string()), pa.array(score), pa.array(accepted)], names=schema.names)

    return kept.mapInArrow(predict, schema)


def fold(column: str, parts: int) -> Column:
    """The part, from 0 to ``parts`` - 1, that a row's id falls into for learning and testing."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts, F.lit(0))


def document_languages(spark: SparkSession, tables_dir: str, rows: int = 1500) -> DataFrame:
    """The language of every document, learned from up to ``rows`` texts a language outside the held-out fifth."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", (fold("doc_id", 5) == 0).alias("held_out"))
    texts, labels = labelled_sample(docs.where(~F.col("held_out")), rows)
    return identify(docs, train(texts, labels) if texts else None, ["doc_id", "held_out"])
