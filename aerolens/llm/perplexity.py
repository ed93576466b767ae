"""Language-model quality filter: character 5-grams with interpolated modified Kneser-Ney smoothing.

The model learns from trusted documents. Its counts are Spark tables, joined
order by order into one probability for every 5-gram that occurs anywhere in
the corpus. These probabilities are then joined with the texts shard by shard:
a shard has a fixed size, so a task's memory does not grow with the model.

A text is judged by its mean and by its worst short passage, since a few
harmful words hardly change the mean of a long text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.id_filter import texts_of
from aerolens.llm.storage import Workspace, workspace
from aerolens.llm.text_arrays import characters, mix
from aerolens.sources.tables import table_path

ORDER = 5
SHARD_ROWS = 1 << 23  # 5-grams per shard: 96 MB of hashes and probabilities
HELD_GRAMS = 1 << 20  # distinct 5-grams a counting task holds before it passes them on
QUANTILE = 0.999  # of the trusted documents' perplexity, per language
MARGIN = 1.1
PASSAGE = 8  # characters
PASSAGE_QUANTILE = 0.99  # of the trusted documents' worst passages, per language
STEPS = 256  # log probabilities are kept in so many steps per unit

_START = "\n" * (ORDER - 1)
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                     0x85EBCA77C2B2AE63], np.uint64)


def _hash(points: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 5-gram from every code point on."""
    n = max(0, len(points) - ORDER + 1)
    return mix(sum((points[k:k + n].astype(np.uint64) * _FACTORS[k] for k in range(ORDER)), np.zeros(n, np.uint64)))


def _grams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces of whole texts: first row, code points, where 5-grams start, their text, their hash.

    Texts get a fixed beginning, so that every character ends exactly one 5-gram.
    """
    for first, points, offsets in characters(pc.binary_join_element_wise(_START, pc.fill_null(column, ""), "")):
        of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets) - (ORDER - 1))
        starts = np.arange(len(of)) + of * (ORDER - 1)
        yield first, points, starts, of, _hash(points)[starts]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task side: distinct 5-grams and how often each occurs."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, counts, points = (np.concatenate(x) for x in zip(*held))
        unique, index, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        return unique, np.bincount(inverse, counts, len(unique)).astype(np.int64), points[index]

    def rows(counts: np.ndarray, points: np.ndarray) -> pa.RecordBatch:
        text = np.frombuffer(points.tobytes().decode("utf-32-le").encode(), np.uint8)
        offsets = np.append(np.flatnonzero((text & 0xC0) != 0x80)[::ORDER], len(text)).astype(np.int32)
        grams = pa.Array.from_buffers(pa.string(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(text)])
        return pa.RecordBatch.from_arrays([grams, pa.array(counts)], ["gram", "n"])

    for batch in batches:
        for _, points, starts, _, hashes in _grams(batch.column(0)):
            unique, index, counts = np.unique(hashes, return_index=True, return_counts=True)
            held.append((unique, counts, points[starts[index][:, None] + np.arange(ORDER)]))
            if len(held) >= 64:
                held = [merged()]
                if len(held[0][0]) > HELD_GRAMS:
                    yield rows(*held.pop()[1:])
    if held:
        yield rows(*merged()[1:])


def gram_counts(texts: DataFrame) -> DataFrame:
    """(gram, n) for every 5-gram of the ``text`` column."""
    return texts.select("text").mapInArrow(_count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def probabilities(trusted: DataFrame, needed: DataFrame, space: Workspace) -> DataFrame:
    """(gram, p): the smoothed probability of the last character after the others, for every ``needed`` 5-gram.

    ``trusted`` has the training counts. Lower orders count in how many
    contexts an n-gram occurs; each order has its own three discounts.
    """
    counts = {ORDER: trusted}
    for k in range(ORDER - 1, 0, -1):
        counts[k] = space.table(counts[k + 1].groupBy(F.substring("gram", 2, k).alias("gram")).agg(F.count("*").alias("n")))
    letters = needed.select(F.substring("gram", ORDER, 1)).distinct().count()
    lower = None
    for k in range(1, ORDER + 1):
        some = counts[k].agg(*(F.count_if(F.col("n") == i) for i in range(1, 5))).first()
        n1, n2, n3, n4 = (max(1, x) for x in some)
        y = n1 / (n1 + 2 * n2)
        discount = [min(i, max(0.05, i - (i + 1) * y * b / a)) for i, (a, b) in enumerate(((n1, n2), (n2, n3), (n3, n4)), 1)]
        less = F.when(F.col("n") == 1, discount[0]).when(F.col("n") == 2, discount[1]).otherwise(discount[2])
        context = F.substring("gram", 1, k - 1).alias("context")
        totals = counts[k].groupBy(context).agg(F.sum("n").alias("total"), F.sum(less).alias("spared"))
        grams = needed.select(F.substring("gram", ORDER - k + 1, k).alias("gram")).distinct()
        found = (grams.select("gram", context, F.substring("gram", 2, k - 1).alias("suffix"))
                 .join(counts[k], "gram", "left").join(totals, "context", "left"))
        if lower is None:
            found = found.withColumn("lower_p", F.lit(1.0 / max(1, letters)))
        else:
            found = found.join(lower.select(F.col("gram").alias("suffix"), F.col("p").alias("lower_p")), "suffix")
        own = F.coalesce((F.col("n") - less) / F.col("total"), F.lit(0.0))
        rest = F.coalesce(F.col("spared") / F.col("total"), F.lit(1.0))
        lower = space.table(found.select("gram", (own + rest * F.col("lower_p")).alias("p")))
    return lower


def _logs(column: pa.Array, shard) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Pieces of whole texts: first row, lengths, and each character's log probability in steps, 0 where the shard lacks its 5-gram."""
    known, logs = shard
    for first, _, _, of, hashes in _grams(column):
        unique, inverse = np.unique(hashes, return_inverse=True)
        at = np.minimum(np.searchsorted(known, unique), len(known) - 1)
        yield first, np.bincount(of), np.where(known[at] == unique, logs[at], np.int16(0))[inverse]


def _look_up(shard):
    """Task side: what one of several shards knows of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, found = np.zeros(batch.num_rows, np.int64), [np.zeros(0, np.int16)]
            for first, sizes, logs in _logs(batch.column(1), shard.value):
                length[first:first + len(sizes)] = sizes
                found.append(logs)
            offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, np.concatenate(found))],
                                             ["doc_id", "logs"])

    return run


def worst_passages(surprise: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text, the highest mean over ``PASSAGE`` characters in a row, or over the whole of a shorter text; 0 if empty."""
    sizes = np.diff(offsets)
    worst, full = np.zeros(len(sizes)), sizes > 0
    if full.any():
        sums = np.concatenate([[0], np.cumsum(surprise)])
        end = np.minimum(np.arange(len(surprise)) + PASSAGE, np.repeat(offsets[1:], sizes))
        begin = np.maximum(end - PASSAGE, np.repeat(offsets[:-1], sizes))
        worst[full] = np.maximum.reduceat((sums[end] - sums[begin]) / (end - begin), offsets[:-1][full])
    return worst


def _scores(doc_ids: pa.Array, pieces: Iterator[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Perplexity of each text and of its worst passage, null for an empty text.

    Pieces of whole texts come one by one, so that memory follows a piece or the longest text, not the batch.
    """
    found = np.full((2, len(doc_ids)), np.nan)
    for first, sizes, logs in pieces:
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        surprise = -logs.astype(np.int32)
        sums = np.concatenate([[0], np.cumsum(surprise, dtype=np.int64)])[offsets]
        full = np.flatnonzero(sizes)
        found[0, first + full] = (np.diff(sums) / np.maximum(sizes, 1))[full]
        found[1, first + full] = worst_passages(surprise, offsets)[full]
    return pa.RecordBatch.from_arrays([doc_ids, *(pa.array(np.exp(x / STEPS), from_pandas=True) for x in found)],
                                      ["doc_id", "perplexity", "passage_perplexity"])


def _score(shard):
    """Task side: score texts with a model of one shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _scores(batch.column(0), _logs(batch.column(1), shard.value))

    return run


def _add_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task side: score texts by what all shards know together; every character has its log in one of them."""
    def pieces(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for i, row in enumerate(column):
            logs = row.values.flatten().to_numpy().reshape(len(row), -1).sum(0, dtype=np.int16)
            yield i, np.array([len(logs)]), logs

    for batch in batches:
        yield _scores(batch.column(0), pieces(batch.column(1)))


SCORE_COLUMNS = "doc_id long, perplexity double, passage_perplexity double"


def perplexities(docs: DataFrame, trusted: DataFrame, space: Workspace) -> DataFrame:
    """(doc_id, perplexity per character, that of the worst passage) of all ``docs`` under a model of the ``trusted`` texts."""
    spark = docs.sparkSession
    model = probabilities(space.table(gram_counts(trusted)), space.table(gram_counts(docs)), space)
    shards, parts = 1 + model.count() // SHARD_ROWS, []
    texts = docs.select("doc_id", "text")
    for k in range(shards):
        rows = model.filter(F.pmod(F.xxhash64("gram"), F.lit(shards)) == k).toArrow()
        text = "".join(rows.column("gram").to_pylist())
        hashes = _hash(np.frombuffer(text.encode("utf-32-le"), np.uint32))[::ORDER]
        order = np.argsort(hashes)
        if not len(order):
            continue
        logs = np.round(np.log(rows.column("p").to_numpy()[order]) * STEPS).astype(np.int16)
        shard = spark.sparkContext.broadcast((hashes[order], logs))
        if shards == 1:
            return space.table(texts.mapInArrow(_score(shard), SCORE_COLUMNS))
        parts.append(space.table(texts.mapInArrow(_look_up(shard), "doc_id long, logs array<smallint>")))
    if not parts:
        return docs.select("doc_id", *(F.lit(None).cast("double").alias(c) for c in ("perplexity", "passage_perplexity")))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return space.table(found.groupBy("doc_id").agg(F.collect_list("logs").alias("logs")).mapInArrow(
        _add_shards, SCORE_COLUMNS))


def judge_fluency(docs: DataFrame, trusted_ids: DataFrame, quantile: float = QUANTILE, margin: float = MARGIN,
                  passage_quantile: float = PASSAGE_QUANTILE) -> DataFrame:
    """Keep the documents that read like the trusted ones of their language.

    ``docs`` needs a unique integer ``doc_id``, ``text`` and ``lang``,
    ``trusted_ids`` a ``doc_id``. Returns doc_id, lang, perplexity, threshold,
    kept, and perplexity and threshold of the worst passage; a kept document
    is within both. The model learns from three quarters of the trusted
    documents. The others, which it has not seen, set the thresholds:
    ``margin`` times a quantile of their perplexity in that language, and a
    quantile of their worst passages, or those of all languages where it has
    none of them. Null and empty texts have no perplexity and are not
    kept; without any trusted text, every other text is.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    with workspace(docs.sparkSession, "perplexity") as space:
        trusted_ids = space.table(trusted_ids.select(F.col("doc_id").cast("long")).distinct())
        unseen = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
        learned = texts_of(docs, trusted_ids.filter(~unseen))
        scored = docs.select("doc_id", "lang").join(perplexities(docs, learned, space), "doc_id")
        limits = [(F.percentile_approx("perplexity", quantile, 10_000) * margin).alias("limit"),
                  F.percentile_approx("passage_perplexity", passage_quantile, 10_000).alias("passage_limit")]
        trusted = scored.join(trusted_ids.filter(unseen), "doc_id", "left_semi")
        overall = trusted.agg(*limits).first()
        by_lang = trusted.groupBy("lang").agg(*limits).withColumnRenamed("lang", "of_lang")
        judged = scored.join(F.broadcast(by_lang) if by_lang.count() < 10_000 else by_lang, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
        threshold, passage_threshold = (F.coalesce(c, F.lit(overall[c]).cast("double")) for c in ("limit", "passage_limit"))
        within = [F.col(c) <= F.coalesce(t, F.lit(float("inf")))
                  for c, t in (("perplexity", threshold), ("passage_perplexity", passage_threshold))]
        return space.result(judged.select(
            "doc_id", "lang", "perplexity", threshold.alias("threshold"), F.coalesce(within[0] & within[1], F.lit(False)).alias("kept"),
            "passage_perplexity", passage_threshold.alias("passage_threshold")))


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity verdict for every document, with a model of the good and harmless labelled ones."""
    docs, labels = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "labels"))
    return judge_fluency(docs, labels.filter("quality = 1 and toxic = 0").select("doc_id"))
