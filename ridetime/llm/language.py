"""Language of whole texts from averaged hashed subword embeddings.

Every text is the average of the embeddings of its 2- to 4-byte subwords,
hashed into buckets, followed by a linear softmax (trained together by
stochastic gradient descent). A temperature fitted on texts outside the
gradient steps calibrates the probabilities, and a text is rejected when even
its best language is unlikely. Subwords that no training text had say nothing,
so texts in other languages end up there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.llm.samples import bounded_sample, held_out
from ridetime.llm.text_bytes import LOWER, Block, blocks
from ridetime.sources.tables import read_table

BUCKETS = 1 << 13
DIMENSIONS = 16
#: Labelled documents of each language that a model learns from.
TRAINING_DOCUMENTS = 1500
#: Least calibrated probability of an accepted language.
MIN_CONFIDENCE = 0.4
UNDETERMINED = "und"

_letters = np.arange(256)
#: A-Z in lower case; other ASCII bytes than letters all count as a gap.
_FOLDED = np.where((_letters >= 128) | ((LOWER >= 97) & (LOWER <= 122)), LOWER, 32).astype(np.uint32)


class LanguageModel(NamedTuple):
    """Languages and, for each bucket, its share of their scores."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray


def subwords(block: Block) -> Iterator[np.ndarray]:
    """How often each bucket's subwords occur in each text."""
    codes = _FOLDED[block.data]
    grams, hashed = codes, []
    for length in (2, 3, 4):
        grams = (grams[:-1] << np.uint32(8)) | codes[length - 1 :]
        hashed.append(((grams + np.uint32(length)) * np.uint32(0x9E3779B1) >> np.uint32(19)).astype(np.int32))
    for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
        yield sum(np.bincount(h[a : max(a, b - k)], minlength=BUCKETS) for k, h in enumerate(hashed, 1))


def _averaged(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_language_model(counts: list[tuple[np.ndarray, np.ndarray]], labels: list[str], epochs: int = 12) -> LanguageModel:
    """Learn from (buckets, counts) of each text and its language.

    Every fifth text only sets the temperature. Without labelled texts the
    model knows no language.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32))
    truth = np.searchsorted(languages, labels)
    rng = np.random.default_rng(1)

    def dense(texts: np.ndarray) -> np.ndarray:
        x = np.zeros((len(texts), BUCKETS), np.float32)
        for row, text in enumerate(texts):
            x[row, counts[text][0]] = counts[text][1]
        return _averaged(x)

    everything = rng.permutation(len(labels))
    calibration, training = everything[: len(labels) // 5], everything[len(labels) // 5 :]
    embeddings = rng.normal(0, 1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        rate = 20 * (1 - epoch / epochs)
        order = rng.permutation(training)
        for first in range(0, len(order), 32):
            batch = order[first : first + 32]
            x = dense(batch)
            hidden = x @ embeddings
            error = _softmax(hidden @ output + bias)
            error[np.arange(len(batch)), truth[batch]] -= 1
            error /= len(batch)
            back = error @ output.T
            output -= rate * hidden.T @ error
            bias -= 0.1 * rate * error.sum(axis=0)
            embeddings -= rate * x.T @ back
    weights = embeddings @ output
    temperature = 1.0
    if len(calibration):
        scores = np.concatenate([dense(calibration[i : i + 256]) @ weights for i in range(0, len(calibration), 256)]) + bias

        def loss(t: float) -> float:
            return -np.log(_softmax(scores / t)[np.arange(len(calibration)), truth[calibration]] + 1e-12).mean()

        temperature = min(np.geomspace(0.25, 8, 41), key=loss)
    return LanguageModel(languages, (weights / temperature).astype(np.float32), bias / temperature)


def train_language_model(labelled: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Model from at most about ``per_language`` rows (doc_id, text, lang) of
    each language; null languages and texts without letters are left out."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(x.nonzero()[0], x) for block in blocks(batch.column("text")) for x in subwords(block)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("lang"),
                    pa.array([i.astype(np.int32) for i, _ in found], pa.list_(pa.int32())),
                    pa.array([x[i].astype(np.int32) for i, x in found], pa.list_(pa.int32())),
                ],
                ["lang", "buckets", "counts"],
            )

    rows = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    rows = bounded_sample(rows, "lang", per_language).where(F.col("text").rlike(r"\p{L}"))
    sample = rows.select("lang", "text").mapInArrow(features, "lang string, buckets array<int>, counts array<int>").toArrow()
    pairs = zip(sample["buckets"], sample["counts"])
    # Views of the collected columns: Python lists would take ten times the memory.
    return fit_language_model([(np.asarray(b.values), np.asarray(c.values)) for b, c in pairs], sample["lang"].to_pylist())


def identify_languages(documents: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Add lang_pred, score and rejected to ``documents``; only text counts.

    lang_pred is the likeliest learned language, or 'und' for texts that are
    null or have no letter (score 0). Texts of undetermined language and
    those below ``min_confidence`` are rejected. All columns of ``documents``
    stay, except earlier ones of these three names. An empty table stays empty.
    """
    model = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        languages, weights, bias = model.value
        scores = np.array([_averaged(x) @ weights for block in blocks(texts) for x in subwords(block)], np.float64)
        if not len(languages):
            return pa.StructArray.from_arrays([pa.nulls(len(texts), pa.string()), pa.array(np.zeros(len(texts)))], ["lang_pred", "score"])
        chances = _softmax(scores.reshape(-1, len(languages)) + bias)
        best = chances.argmax(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(np.array(languages, object)[best], pa.string()), pa.array(chances.max(axis=1))], ["lang_pred", "score"]
        )

    found = documents.drop("lang_pred", "score", "rejected").withColumn("_predicted", predict("text"))
    known = F.col("text").rlike(r"\p{L}") & F.col("_predicted.lang_pred").isNotNull()
    return (
        found.withColumn("lang_pred", F.when(known, F.col("_predicted.lang_pred")).otherwise(UNDETERMINED))
        .withColumn("score", F.when(known, F.col("_predicted.score")).otherwise(0.0))
        .withColumn("rejected", (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < min_confidence))
        .drop("_predicted")
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document of the folder, learned from the
    four fifths of the labelled ones that are not held out."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    model = train_language_model(documents.where(~held_out("doc_id")))
    rows = documents.select("doc_id", held_out("doc_id").alias("held_out"), "text")
    return identify_languages(rows, model).drop("text")
