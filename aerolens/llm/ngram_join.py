"""Near-duplicate documents: a Jaccard similarity join on word shingles.

Each text becomes the set of its word windows. Sets are ordered rare-first
under one global order, so two sets that are similar enough must share a window
within short prefixes. Only documents that do are compared, after length,
positional and suffix filters, each pair once and on the complete sets.

Large groups of copies never expand into all their pairs: equal sets are
collapsed first, then the documents sharing a prefix window are compared with
one hub of that window, and a last pass compares only what is still in
different groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.components import connected_components
from aerolens.llm.id_filter import id_filter, id_slot, may_hold
from aerolens.llm.storage import Workspace, without, workspace
from aerolens.llm.text_arrays import mix, shingle_sets, texts
from aerolens.sources.tables import table_path

ORDER_BITS = 22  # slots of the frequency order, one byte each
HELD_WINDOWS = 1 << 22  # window hashes a task holds before it counts them


def _repeated_windows(size: int):
    """Task side of the frequency order: windows that occur in several of the task's documents, with their number."""

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        unique, counts = np.unique(np.concatenate(held), return_counts=True)
        often = counts > 1
        return pa.RecordBatch.from_arrays([pa.array(unique[often].view(np.int64)), pa.array(counts[often])], ["window", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in batches:
            for piece in texts(batch.column(0)):
                sets = list(shingle_sets(piece.lowered(), size))
                held += sets
                total += sum(map(len, sets))
                if total > HELD_WINDOWS:
                    yield counted(held)
                    held, total = [], 0
        if held:
            yield counted(held)

    return run


def frequency_levels(docs: DataFrame, size: int, bits: int = ORDER_BITS) -> np.ndarray:
    """A level from 0 (rare) to 127 for each of 2**bits hashed window slots, from all documents.

    The join is exact under any order; the levels only keep frequent windows
    out of the prefixes. So windows that no task sees twice count as rare, and
    the table has a fixed size whatever the corpus.
    """
    windows = (docs.select("text").mapInArrow(_repeated_windows(size), "window long, n long")
               .groupBy("window").agg(F.sum("n").alias("n")))
    slots = (windows.groupBy(F.shiftrightunsigned("window", 64 - bits).alias("slot"))
             .agg(F.max(F.least(F.lit(127), F.floor(F.log2("n") * 4))).cast("int").alias("level")).toArrow())
    levels = np.zeros(1 << bits, np.uint8)
    levels[slots.column("slot").to_numpy()] = slots.column("level").to_numpy()
    return levels


def ordered(shingles: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The set in global order: rarity level in the top bits, window hash below it."""
    slots = shingles >> np.uint64(64 - int(np.log2(len(levels))))
    return np.sort((levels[slots.astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (shingles >> np.uint64(8)))


def _prefix_length(n: int, threshold: Fraction) -> int:
    return n - -(-threshold.numerator * n // threshold.denominator) + 1


def outline(shingles: np.ndarray) -> np.ndarray:
    """How many of a set's hashes fall in each of 2**k equal ranges, about 8 to 16 in one."""
    bits = max(0, (len(shingles) // 8).bit_length() - 1)
    places = (shingles >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(shingles), np.int64)
    return np.bincount(places, minlength=1 << bits).astype(np.uint16)


def may_be_similar(x: np.ndarray, y: np.ndarray, threshold: Fraction) -> bool:
    """Suffix filter: in each range two sets share at most what the smaller part holds."""
    parts = min(len(x), len(y))
    x, y = (s.reshape(parts, -1).sum(1, dtype=np.int64) for s in (x, y))
    p, q = threshold.numerator, threshold.denominator
    return bool(np.minimum(x, y).sum() * (p + q) >= p * (x.sum() + y.sum()))


def _signatures(size: int, threshold: Fraction, levels):
    """Task side: per document its set size, a 128-bit signature and outline of the set, and its rare-first prefix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, high, low, prefixes, outlines = [], [], [], [], []
            for piece in texts(batch.column(1)):
                for s in shingle_sets(piece.lowered(), size):
                    sizes.append(len(s))
                    high.append(int(s.sum(dtype=np.uint64).astype(np.int64)))
                    low.append(int(mix(s).sum(dtype=np.uint64).astype(np.int64)))
                    outlines.append(outline(s).tobytes())
                    keep = _prefix_length(len(s), threshold) if len(s) else 0
                    prefixes.append(ordered(s, levels.value)[:keep].astype(np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(high, pa.int64()), pa.array(low, pa.int64()),
                 pa.ListArray.from_arrays(offsets, np.concatenate(prefixes)), pa.array(outlines, pa.binary())],
                ["doc_id", "n_shingles", "high", "low", "prefix", "outline"])

    return run


def _full_sets(size: int, levels, wanted):
    """Task side: the complete ordered set of each document that may be in a candidate pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(may_hold(wanted.value, batch.column(2)))
            sets = [ordered(s, levels.value).tobytes()
                    for piece in texts(batch.column(1)) for s in shingle_sets(piece.lowered(), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return run


def similar(x: np.ndarray, y: np.ndarray, threshold: Fraction) -> bool:
    """Whether two ordered sets reach the Jaccard threshold."""
    p, q = threshold.numerator, threshold.denominator
    return len(np.intersect1d(x, y, assume_unique=True)) * (p + q) >= p * (len(x) + len(y))


def _keep_pairs(test, kind: type, threshold: Fraction):
    """Task side: the pairs (a, b) whose two binary columns, read as ``kind``, pass the test."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [test(np.frombuffer(x.as_buffer(), kind), np.frombuffer(y.as_buffer(), kind), threshold)
                    for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _verified(pairs: DataFrame, docs: DataFrame, signed: DataFrame, size: int, threshold: Fraction, levels,
              space: Workspace) -> DataFrame:
    """The pairs (a, b) that reach the threshold: first by their outlines, then by their complete sets."""

    def kept(pairs: DataFrame, sets: DataFrame, test, kind: type) -> DataFrame:
        left, right = (sets.toDF(side, f"{side}_set") for side in "ab")
        return space.table(pairs.join(right, "b").join(left, "a").select("a", "b", "a_set", "b_set")
                           .mapInArrow(_keep_pairs(test, kind, threshold), "a long, b long"))

    pairs = kept(pairs, signed.select("doc_id", "outline"), may_be_similar, np.uint16)
    ids = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))).distinct()
    wanted = pairs.sparkSession.sparkContext.broadcast(id_filter(ids))
    sets = space.table(docs.select("doc_id", "text", id_slot().alias("slot"))
                       .mapInArrow(_full_sets(size, levels, wanted), "doc_id long, shingles binary"))
    return kept(pairs, sets, similar, np.uint64)


def similar_groups(docs: DataFrame, size: int = 5, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``threshold`` or more.

    ``docs`` needs a unique integer ``doc_id`` and ``text``; other columns are
    ignored. Returns one row per document: doc_id, n_shingles (size of its set)
    and component_id, the smallest doc_id reachable over links, itself
    included. A null or blank text has an empty set and links with nothing; a
    text of fewer than ``size`` words is one shingle. A-Z are compared in lower case.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    with workspace(spark, "ngram_join") as space:
        levels = spark.sparkContext.broadcast(frequency_levels(docs, size))
        signed = space.table(docs.mapInArrow(
            _signatures(size, threshold, levels),
            "doc_id long, n_shingles long, high long, low long, prefix array<long>, outline binary"))
        # One representative stands for all documents with the same set.
        key = ["n_shingles", "high", "low"]
        members = signed.filter("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("rep"))
        members = space.table(members)
        posted = (signed.join(members.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
                  .select("doc_id", F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("pos", "window")))
        frequent = posted.groupBy("window").agg(F.count("*").alias("docs")).filter("docs > 1")
        shared = space.table(posted.join(frequent, "window"))

        # Each document is first compared with one hub. The hub of a window is its most
        # typical document, the one whose prefix windows are shared most widely.
        typical = shared.groupBy("doc_id").agg((F.sum("docs") / F.first("n")).alias("typical"))
        rated = shared.join(typical, "doc_id")
        hubs = rated.groupBy("window").agg(F.max(F.struct("typical", "doc_id")).alias("hub"))
        with_hub = space.table(shared.join(hubs, "window").filter("hub.doc_id <> doc_id").groupBy(F.col("doc_id").alias("b"))
                               .agg(F.max("hub").alias("hub")).select(F.col("hub.doc_id").alias("a"), "b"))
        links = _verified(with_hub, docs, signed, size, threshold, levels, space)
        groups = space.table(connected_components(links, space))

        # What is left: documents that share a prefix window but not yet a group.
        # Each such pair has a member outside the window's largest group, so the
        # members inside it are never paired with each other.
        rest = (shared.drop("docs").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                .withColumn("component", F.coalesce("component", "doc_id")))
        sizes = rest.groupBy("window", "component").agg(F.count("*").alias("docs"))
        main = (sizes.groupBy("window").agg(F.max(F.struct("docs", "component")).alias("main"), F.count("*").alias("groups"))
                .filter("groups > 1").select("window", F.col("main.component").alias("main")))
        mixed = space.table(rest.join(main, "window"))
        outside = mixed.filter("component <> main").select(
            "window", F.col("doc_id").alias("a"), F.col("n").alias("an"), F.col("pos").alias("apos"),
            F.col("component").alias("acomponent"))
        # Length filter, then the positional filter: before the first window that two similar
        # sets share, each can only hold as many others as it may lack in common.
        p, q = threshold.numerator, threshold.denominator
        needed = F.expr("n + an") * p
        crossing = (mixed.join(outside, (mixed["window"] == outside["window"]) & (F.col("component") != F.col("acomponent"))
                               & ((F.col("component") == F.col("main")) | (F.col("doc_id") > F.col("a")))
                               & (F.least("n", "an") * q >= F.greatest("n", "an") * p)
                               & (F.expr("n - pos") * (p + q) >= needed) & (F.expr("an - apos") * (p + q) >= needed))
                    .select(F.least("a", "doc_id").alias("a"), F.greatest("a", "doc_id").alias("b")).distinct())
        crossing = crossing.join(with_hub.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")),
                                 ["a", "b"], "left_anti")
        more = _verified(space.table(crossing), docs, signed, size, threshold, levels, space)
        groups = connected_components(links.unionByName(more), space)

        by_set = (members.join(groups.withColumnRenamed("node", "rep"), "rep", "left")
                  .select(*key, F.coalesce("component", "rep").alias("component_id")))
        return space.result(signed.select("doc_id", *key).join(by_set, key, "left").select(
            "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: 4-word shingles, similarity 0.85 or more."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return similar_groups(docs, size=4, threshold=Fraction(85, 100))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group, with all columns of ``docs``."""
    return without(docs, similar_groups(docs).filter("doc_id <> component_id").select("doc_id"), "ngram_join")
