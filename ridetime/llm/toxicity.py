"""Toxic documents and the sentences that make them so.

Multiple-instance learning: only documents are labelled. Each sentence gets a
chance from the weights of its hashed words and stems, a document is toxic if at least
one of its sentences is (noisy-or), and the weights are learned through that
combination, so they also point at the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.llm.samples import bounded_sample, held_out
from ridetime.llm.storage import stored
from ridetime.llm.text_bytes import BYTE_CODES, LOWER, Block, blocks, prefix_sums, runs, span_hashes
from ridetime.sources.tables import read_table

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
STEM_BYTES = 4
#: Training documents that must hold a feature for it to count.
LEAST_DOCUMENTS = 8
#: Labelled documents of each class that a model learns from.
TRAINING_DOCUMENTS = 6000

_codes = np.arange(256)
_WORD = (_codes >= 128) | ((LOWER >= 97) & (LOWER <= 122)) | ((_codes >= 48) & (_codes <= 57))
_STOP = np.isin(_codes, list(b".!?\n"))
_FOLDED = BYTE_CODES[LOWER]


class ToxicityModel(NamedTuple):
    weights: np.ndarray
    bias: float


def sentence_words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sentences of a block: the distinct features of each (bucket and
    sentence, in order of sentence), and where each sentence starts (bytes).

    A sentence ends with its text, or at a stop. The features are its words
    and, for inflected forms, the stems of longer words.
    """
    starts, ends, _ = runs(block.data, block.offsets, _WORD)
    firsts = np.union1d(np.flatnonzero(_STOP[block.data]) + 1, block.offsets[:-1])
    firsts = firsts[firsts < len(block.data)]
    sentence = np.searchsorted(firsts, starts, "right") - 1
    sums = prefix_sums(block.data, _FOLDED)
    long = ends - starts > STEM_BYTES
    hashes = np.concatenate([span_hashes(sums, starts, ends), span_hashes(sums, starts[long], starts[long] + STEM_BYTES)])
    keys = np.unique(np.concatenate([sentence, sentence[long]]) << BUCKET_BITS | (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    return keys & (BUCKETS - 1), keys >> BUCKET_BITS, firsts


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def fit_toxicity_model(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 1500) -> ToxicityModel:
    """Learn word weights from (buckets, sentence of each) of every text and
    the texts' labels (0 or 1), by at least ``steps`` gradient steps of 32
    texts, scaled per word. Without texts of both classes every text gets the
    same chance."""
    weights, seen = np.zeros(BUCKETS), np.full(BUCKETS, 1.0)
    share = float(np.clip(np.mean(labels), 1e-3, 1 - 1e-3)) if len(labels) else 0.5
    if len(np.unique(labels)) < 2:
        return ToxicityModel(weights.astype(np.float32), float(np.log(share / (1 - share))))
    # The rarer toxic texts count as much as the clean ones together.
    balance = (1 - share) / share
    bias, bias_seen = -5.0, 1.0
    rng = np.random.default_rng(3)
    held_by = np.zeros(BUCKETS, np.int64)
    for buckets, _ in texts:
        held_by[np.unique(buckets)] += 1
    texts = [(b[held_by[b] >= LEAST_DOCUMENTS], s[held_by[b] >= LEAST_DOCUMENTS]) for b, s in texts]
    for _ in range(max(6, 32 * steps // len(texts))):
        order = rng.permutation(len(texts))
        for first in range(0, len(order), 32):
            batch = [i for i in order[first : first + 32] if len(texts[i][0])]
            if not batch:
                continue
            counts = [texts[i][1][-1] + 1 for i in batch]
            shift = np.cumsum([0, *counts])
            buckets = np.concatenate([texts[i][0] for i in batch])
            sentence = np.concatenate([texts[i][1] + s for i, s in zip(batch, shift)])
            owner = np.repeat(np.arange(len(batch)), counts)
            z = np.bincount(sentence, weights[buckets], minlength=shift[-1]) + bias
            clean = np.exp(-np.bincount(owner, _softplus(z)))
            toxic = labels[batch] == 1
            # d(loss)/d(clean chance), carried to each sentence's score.
            pull = np.where(toxic, -balance * clean / np.maximum(1 - clean, 1e-6), 1.0)[owner] * np.exp(-_softplus(-z))
            touched, where = np.unique(buckets, return_inverse=True)
            slope = np.bincount(where, pull[sentence])
            slope = slope + 1e-3 * weights[touched]
            seen[touched] += slope**2
            weights[touched] -= 0.5 * slope / np.sqrt(seen[touched])
            bias_seen += pull.sum() ** 2
            bias -= 0.5 * pull.sum() / np.sqrt(bias_seen)
    return ToxicityModel(weights.astype(np.float32), float(bias))


def train_toxicity_model(labelled: DataFrame, per_label: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Model from at most about ``per_label`` rows (doc_id, text, toxic) of
    each label; rows with a null label or text are left out."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, sentences = [], []
            for block in blocks(batch.column("text")):
                buckets, sentence, firsts = sentence_words(block)
                cuts = np.searchsorted(sentence, np.searchsorted(firsts, block.offsets))
                for a, b in zip(cuts[:-1], cuts[1:]):
                    words.append(buckets[a:b].astype(np.int32))
                    sentences.append((sentence[a:b] - (sentence[a] if b > a else 0)).astype(np.int32))
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(words, kind), pa.array(sentences, kind)], ["toxic", "words", "sentences"]
            )

    rows = labelled.where("toxic in (0, 1) and text is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"), "text")
    sample = bounded_sample(rows, "toxic", per_label).select("toxic", "text")
    found = sample.mapInArrow(features, "toxic int, words array<int>, sentences array<int>").toArrow()
    texts = [
        (np.asarray(w.values), np.asarray(s.values))
        for chunk in zip(found["words"].chunks, found["sentences"].chunks)
        for w, s in zip(*chunk)
    ]
    return fit_toxicity_model(texts, found["toxic"].to_numpy())


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add score, predicted and offending to ``documents``; only text counts.

    score is the chance that at least one sentence is toxic, predicted is 1
    from a score of 0.5, and offending lists the text of every sentence that
    alone reaches 0.5. A null or empty text has no sentence but gets the score
    of one without words. All columns of ``documents`` stay, except earlier
    ones of these names.
    """
    model = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<score double, offending array<string>>")
    def score(texts: pa.Array) -> pa.Array:
        weights, bias = model.value
        scores, offending = [], []
        for block in blocks(texts):
            buckets, sentence, firsts = sentence_words(block)
            z = np.bincount(sentence, weights[buckets], minlength=len(firsts)) + bias
            owner = np.searchsorted(block.offsets, firsts, "right") - 1
            count = len(block.offsets) - 1
            # Sentences without words say nothing; a text has at least one sentence.
            spoken = np.bincount(sentence, minlength=len(firsts)) > 0
            total = np.bincount(owner[spoken], _softplus(z[spoken]), minlength=count)
            total[np.bincount(owner[spoken], minlength=count) == 0] = _softplus(np.array(bias))
            scores.append(1 - np.exp(-total))
            found: list[list[str]] = [[] for _ in range(count)]
            stops = np.append(firsts[1:], len(block.data))
            for s in np.flatnonzero(spoken & (z >= 0)):
                found[owner[s]].append(block.data[firsts[s] : stops[s]].tobytes().decode(errors="replace").strip())
            offending += found
        values = np.concatenate(scores) if scores else np.zeros(0)
        return pa.StructArray.from_arrays(
            [pa.array(values), pa.array(offending, pa.list_(pa.string()))], ["score", "offending"]
        )

    return (
        documents.drop("score", "predicted", "offending")
        .withColumn("_scored", score("text"))
        .withColumn("score", F.col("_scored.score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
        .withColumn("offending", F.col("_scored.offending"))
        .drop("_scored")
    )


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document of the folder, learned from the labels of
    the documents that are not held out."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    labels = read_table(spark, tables, "labels").where("toxic is not null").select("doc_id", "toxic")
    labels = labels.where(~held_out("doc_id")).groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where("toxic in (0, 1)")
    # Chosen by id first: only the texts to learn from are fetched, and their number is bounded.
    chosen = bounded_sample(labels, "toxic", TRAINING_DOCUMENTS)
    model = train_toxicity_model(stored(documents.join(F.broadcast(chosen), "doc_id")))
    return score_toxicity(documents.select("doc_id", held_out("doc_id").alias("held_out"), "text"), model).drop("text")
