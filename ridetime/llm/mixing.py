"""Mixing documents to target token shares by iterative proportional fitting.

Tokens are counted by source, language and topic. Raking finds one factor for
each value of the three, so that the re-weighted tokens meet the target share
of every source, every language and every topic at once. Documents are then
sampled with chances proportional to those factors. Where a value is scarcer
than its target asks for, its documents are expected more than once.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.llm.packing import default_tokenizer_file
from ridetime.llm.storage import row_key, stored
from ridetime.llm.text_bytes import BYTE_CODES, LOWER, blocks, prefix_sums, runs, span_hashes
from ridetime.llm.tokens import TokenCounter, token_counter
from ridetime.sources.tables import read_table

log = logging.getLogger("ridetime")

TOPICS = 8
#: Most passes over all documents in which topics are learned.
TOPIC_ROUNDS = 15
#: Targets are shares to this power, scaled to 1: below 1, small sources, languages and topics gain.
FLATTENING = 0.7
#: Share of all tokens to keep.
KEEP = 0.5
#: Largest relative miss of a target at which raking stops, and its most rounds.
TOLERANCE = 1e-3
ROUNDS = 40

_BUCKETS = 1 << 12
_UNIT = 1 << 24
_WORDS = pa.struct({"tokens": pa.int64(), "buckets": pa.binary(), "counts": pa.binary()})
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_FOLDED = BYTE_CODES[LOWER]


def _word_counts(texts: pa.Array, counter: TokenCounter) -> pa.Array:
    """Number of tokens of each text, and its distinct hashed words (16 bits
    each) with their counts (32 bits each)."""
    found = [pa.array([], _WORDS)]
    for block in blocks(texts):
        starts, ends, bounds = runs(block.data, block.offsets, ~_SPACE)
        hashes = span_hashes(prefix_sums(block.data, _FOLDED), starts, ends)
        cased = hashes if counter.ignores_case else span_hashes(prefix_sums(block.data), starts, ends)
        tokens = counter.count(block.data, block.offsets, starts, ends, cased)
        buckets = (hashes >> np.uint64(52)).astype(np.int64)
        n = len(bounds) - 1
        keys, counts = np.unique(np.repeat(np.arange(n), np.diff(bounds)) * _BUCKETS + buckets, return_counts=True)
        edges = np.searchsorted(keys, np.arange(n + 1) * _BUCKETS)
        packed = [
            pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((edges * x.itemsize).astype(np.int32)), pa.py_buffer(x)])
            for x in ((keys % _BUCKETS).astype("<u2"), counts.astype("<u4"))
        ]
        found.append(pa.StructArray.from_arrays([pa.array(tokens, pa.int64()), *packed], fields=list(_WORDS)))
    return pa.concat_arrays(found)


def with_words(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add _words to ``documents``: what topics and shares need of each text.
    Tokens are those of packing, by its tokenizer unless another is named."""
    with open(tokenizer_file or default_tokenizer_file(), encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("struct<tokens long, buckets binary, counts binary>")
    def measure(texts: pa.Array) -> pa.Array:
        return _word_counts(texts, token_counter(definition.value))

    return documents.withColumn("_words", measure("text"))


def _unpacked(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a binary column, and where each row's begin and end."""
    wide = column.cast(pa.large_binary())
    _, ends, body = wide.buffers()
    offsets = np.frombuffer(ends, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    size = np.dtype(kind).itemsize
    if offsets[-1] == offsets[0]:
        return np.zeros(0, kind), np.zeros(len(offsets), np.int64)
    return np.frombuffer(body, kind, (offsets[-1] - offsets[0]) // size, offsets[0]), (offsets - offsets[0]) // size


def _profiles(buckets: pa.Array, counts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Unit vectors of damped word counts, some texts at a time: the buckets
    with words, their weights, and where each text's begin and end."""
    for first in range(0, len(buckets), 256):
        places, edges = _unpacked(buckets.slice(first, 256), "<u2")
        held, _ = _unpacked(counts.slice(first, 256), "<u4")
        words = np.diff(np.r_[0, np.cumsum(held, dtype=np.int64)][edges])
        yield places.astype(np.int64), np.sqrt(held / np.repeat(words, np.diff(edges))).astype(np.float32), edges


def _nearest(places: np.ndarray, weights: np.ndarray, edges: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The topic of each text: the last row of ``centres`` is taken off the scores."""
    scores = np.repeat(-centres[_BUCKETS:], len(edges) - 1, axis=0)
    filled = np.flatnonzero(np.diff(edges))
    if len(filled):
        shares = np.take(centres, places, axis=0)
        shares *= weights[:, None]
        scores[filled] += np.add.reduceat(shares, edges[filled], axis=0)
    return scores.argmax(axis=1)


def _topic_sums(words: DataFrame, centres: np.ndarray) -> np.ndarray:
    """For each topic, the sum of the profiles nearest to it and, in the last
    column, their number. Whole units are added, so order does not matter."""
    shared = words.sparkSession.sparkContext.broadcast(centres)
    shape = (centres.shape[1], _BUCKETS + 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for places, weights, edges in _profiles(batch.column("buckets"), batch.column("counts")):
                topic = _nearest(places, weights, edges, shared.value)
                cells = np.repeat(topic, np.diff(edges)) * shape[1] + places
                sums += np.bincount(cells, np.rint(weights * _UNIT), sums.size).reshape(shape)
                sums[:, _BUCKETS] += np.bincount(topic, minlength=shape[0])
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array(sums.ravel()[cells].astype(np.int64))], ["cell", "units"])

    found = words.mapInArrow(add_up, "cell long, units long").groupBy("cell").agg(F.sum("units").alias("units")).toArrow()
    sums = np.zeros(shape)
    sums.ravel()[found["cell"].to_numpy()] = found["units"].to_numpy()
    sums[:, :_BUCKETS] /= _UNIT
    return sums


def learn_topics(rows: DataFrame, topics: int = TOPICS) -> np.ndarray:
    """Topic centres: spherical k-means over the words of all ``rows`` (of
    ``with_words``). Each round is one pass in Spark that returns one sum for
    each topic. It starts from different texts chosen by a hash."""
    words = rows.where("length(_words.buckets) > 0").select("_words.buckets", "_words.counts")
    keyed = words.withColumn("key", F.xxhash64("buckets", "counts"))
    keys = [r["key"] for r in keyed.select("key").distinct().orderBy("key").limit(topics).collect()]
    if not keys:
        return np.zeros((_BUCKETS + 1, 1), np.float32)
    total = _topic_sums(words, np.zeros((_BUCKETS + 1, 1), np.float32))[0]
    mean = total[:_BUCKETS] / total[_BUCKETS]
    first = keyed.where(F.col("key").isin(keys)).dropDuplicates(["key"]).orderBy("key").toArrow().combine_chunks()
    centres = np.zeros((len(first), _BUCKETS))
    for places, weights, edges in _profiles(*(first[c].combine_chunks() for c in ("buckets", "counts"))):
        centres[np.repeat(np.arange(len(first)), np.diff(edges)), places] = weights
    centres -= mean
    before = None
    for _ in range(TOPIC_ROUNDS):
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
        # The common mean is taken off the scores instead of every profile.
        scored = np.concatenate([centres, (centres @ mean)[:, None]], axis=1).T.astype(np.float32)
        sums = _topic_sums(words, scored)
        if before is not None and np.array_equal(sums, before):
            break
        before, n = sums, sums[:, _BUCKETS:]
        centres = np.where(n > 0, sums[:, :_BUCKETS] / np.maximum(n, 1) - mean, centres)
    return scored


def with_topics(rows: DataFrame, centres: np.ndarray) -> DataFrame:
    """Replace _words in ``rows`` by _topic and _tokens."""
    shared = rows.sparkSession.sparkContext.broadcast(centres)

    @F.arrow_udf("int")
    def nearest(buckets: pa.Array, counts: pa.Array) -> pa.Array:
        found = [_nearest(*profiles, shared.value) for profiles in _profiles(buckets, counts)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *found]), pa.int32())

    return rows.withColumn("_topic", nearest("_words.buckets", "_words.counts")).withColumn("_tokens", F.col("_words.tokens")).drop("_words")


def _targets(tokens: np.ndarray, flattening: float) -> np.ndarray:
    shares = np.where(tokens > 0, tokens, 0.0) ** flattening * (tokens > 0)
    return shares / max(shares.sum(), 1e-300)


def rake(tokens: DataFrame, flattening: float = FLATTENING, keep: float = KEEP) -> DataFrame:
    """Expected copies of each document of every (source, lang, topic) of
    ``tokens``, which also has tokens, their number.

    Sources stay in Spark, however many there are: each round sets all source
    factors in one pass and returns one sum for each language and topic, whose
    factors are then set here. Copies are scaled to a share of ``keep`` of all
    tokens. A miss of the targets by more than TOLERANCE is logged.
    """
    tokens = stored(tokens.where("tokens > 0"))
    cells = tokens.groupBy("lang", "topic").agg(F.sum("tokens").alias("tokens")).collect()
    if not cells:
        return tokens.select("source", "lang", "topic", F.lit(1.0).alias("expected"))
    langs, lang = np.unique([c["lang"] for c in cells], return_inverse=True)
    topics, topic = np.unique([c["topic"] for c in cells], return_inverse=True)
    held = np.array([c["tokens"] for c in cells], float)
    lang_target = _targets(np.bincount(lang, held), flattening)
    topic_target = _targets(np.bincount(topic, held), flattening)
    place = tokens.sparkSession.createDataFrame([(c["lang"], c["topic"], i) for i, c in enumerate(cells)], "lang string, topic int, cell int")

    sources = tokens.groupBy("source").agg(F.sum("tokens").alias("all"))
    scale = sources.agg(F.sum(F.pow("all", F.lit(flattening)))).first()[0]
    placed = stored(
        tokens.join(F.broadcast(place), ["lang", "topic"]).join(
            stored(sources.select("source", (F.pow("all", F.lit(flattening)) / scale).alias("target"))), "source"
        )
    )
    by_source = stored(
        placed.groupBy("source", "target").agg(F.map_from_entries(F.collect_list(F.struct("cell", "tokens"))).alias("held"))
    )

    def factor(factors: np.ndarray) -> Column:
        return F.array(*[F.lit(float(x)) for x in factors])

    factors = np.ones(len(cells))
    for attempt in range(ROUNDS):
        weighted = F.transform_values("held", lambda cell, n: n * F.get(factor(factors), cell))
        total = F.aggregate(F.map_values("weighted"), F.lit(0.0), lambda a, b: a + b)
        sums = (
            by_source.withColumn("weighted", weighted)
            .withColumn("total", total)
            .select("target", "total", F.explode("weighted").alias("cell", "n"))
            .groupBy("cell")
            .agg(F.sum(F.col("n") * F.col("target") / F.col("total")))
            .collect()
        )
        now = np.zeros(len(cells))
        now[[r[0] for r in sums]] = [r[1] for r in sums]
        miss = max(np.abs(np.bincount(lang, now) / lang_target - 1).max(), np.abs(np.bincount(topic, now) / topic_target - 1).max())
        if miss <= TOLERANCE:
            break
        if attempt == ROUNDS - 1:
            log.warning("shares miss their targets by up to %.1f %%", 100 * miss)
        for _ in range(20):
            for group, target in ((lang, lang_target), (topic, topic_target)):
                change = (target / np.maximum(np.bincount(group, now), 1e-300))[group]
                factors, now = factors * change, now * change
    totals = by_source.select(
        "source", F.aggregate(F.map_values(F.transform_values("held", lambda cell, n: n * F.get(factor(factors), cell))), F.lit(0.0), lambda a, b: a + b).alias("total")
    )
    weight = F.get(factor(factors), F.col("cell")) * F.col("target") / F.col("total") * float(held.sum())
    return stored(placed.join(stored(totals), "source").select("source", "lang", "topic", (keep * weight).alias("expected")))


def mix_documents(documents: DataFrame, flattening: float = FLATTENING, keep: float = KEEP) -> DataFrame:
    """Add topic, tokens, expected, copies and sampled to ``documents``.

    ``documents`` has doc_id, text, source and lang. copies says how often a
    document belongs in the mix, sampled whether it does at all: expected is
    rounded up or down by a hash of the row, so that the average is kept and
    repeated rows and repeated runs agree. Null sources and
    languages each form a value of their own. Texts without tokens have no
    weight in any share and are always sampled once. All columns stay, except
    earlier ones of the five names. An empty table stays empty.
    """
    return _mixed(_measured(documents.drop("topic", "tokens", "expected", "copies", "sampled")), flattening, keep)


def _measured(documents: DataFrame) -> DataFrame:
    """Add all that mixing needs of the texts: _words and _draw, from 0 to 1."""
    draw = F.pmod(F.xxhash64(row_key("doc_id", "text"), F.lit(29)), F.lit(1 << 40)) / float(1 << 40)
    return with_words(documents).withColumn("_draw", draw)


def _mixed(documents: DataFrame, flattening: float = FLATTENING, keep: float = KEEP) -> DataFrame:
    """``mix_documents`` for measured documents, which need no text any more."""
    documents = stored(documents)
    rows = with_topics(documents, learn_topics(documents)).withColumn("_source", F.coalesce("source", F.lit(""))).withColumn("_lang", F.coalesce("lang", F.lit("")))
    tokens = rows.groupBy(F.col("_source").alias("source"), F.col("_lang").alias("lang"), F.col("_topic").alias("topic")).agg(F.sum("_tokens").alias("tokens"))
    chances = rake(tokens, flattening, keep).select(
        F.col("source").alias("_source"), F.col("lang").alias("_lang"), F.col("topic").alias("_topic"), "expected"
    )
    return (
        rows.join(chances, ["_source", "_lang", "_topic"], "left")
        .withColumn("expected", F.when(F.col("_tokens") > 0, F.col("expected")).otherwise(1.0))
        .withColumn("copies", F.floor(F.col("expected") + F.col("_draw")))
        .withColumn("sampled", F.col("copies") > 0)
        .withColumnsRenamed({"_topic": "topic", "_tokens": "tokens"})
        .drop("_source", "_lang", "_draw")
    )


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Topic, expected and drawn copies of every document of the folder."""
    documents = read_table(spark, tables, "documents").select("doc_id", "source", "lang", "text")
    return _mixed(_measured(documents).drop("text"))
