"""Compare document filters in every order: what each removes, and what another had removed already.

The word filters work on a sparse document-term matrix:

1. Tasks cut the documents into shards. A shard is a compressed sparse row
   matrix whose columns are its own words.
2. The shards' words, not their counts, are exchanged by hash range and numbered
   there: one global dictionary, each word sent once per shard.
3. Every shard gets its words' numbers back and is rewritten with them.

A row's sum is the document's length in words; its entries are its distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolens.llm.storage import Workspace, workspace
from aerolens.llm.text_arrays import Texts, texts
from aerolens.sources.tables import table_path

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = "[#$%&*|]"
FILTERS = "ABCDE"

BYTES_PER_BUCKET = 8 << 20  # words numbered at once, repeats across shards counted


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte strings [start, end) of ``data``."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at])])


def _join(words: pa.ListArray) -> pa.Array:
    """Each list of words as one string; words hold no blanks, so a blank parts them."""
    return pc.binary_join(words, pa.scalar(b" ", pa.binary()))


def _split(joined: pa.Array) -> pa.ListArray:
    return pc.split_pattern(joined, b" ")


def _word_hashes(piece: Texts) -> np.ndarray:
    """Hashes of texts that are one word each."""
    return piece.hashes(piece.offsets[:-1], piece.offsets[1:])


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One shard per batch of (text, document): its rows, and its words ordered by hash."""
    task = TaskContext.get().partitionId()
    for number, batch in enumerate(batches):
        # Counted piece by piece, so only the matrix's own entries are held for a whole batch.
        seen, words, entries, counts, sizes = [np.zeros(0, np.uint64)], [], [], [], [np.zeros(1, np.int64)]
        for piece in texts(batch.column(0)):
            starts, ends, row = piece.words
            distinct, first, word = np.unique(piece.hashes(starts, ends), return_index=True, return_inverse=True)
            cells, times = np.unique(row * len(distinct) + word, return_counts=True)
            row, word = np.divmod(cells, max(len(distinct), 1))
            seen.append(distinct)
            words.append(_slices(piece.data, starts[first], ends[first]))
            entries.append(distinct[word])
            counts.append(times.astype(np.int32).tobytes())
            sizes.append(np.bincount(row, minlength=len(piece)))
        n = batch.num_rows
        vocabulary, first = np.unique(np.concatenate(seen), return_index=True)
        columns = [np.searchsorted(vocabulary, codes).astype(np.int32).tobytes() for codes in entries]
        listed = pa.concat_arrays(words).take(pa.array(first)).cast(pa.binary()) if words else pa.array([], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array([(task << 32) + number]), pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), batch.column(1)),
             pa.array([np.cumsum(np.concatenate(sizes)).astype(np.int64).tobytes()], pa.binary()),
             pa.array([b"".join(columns)], pa.binary()), pa.array([b"".join(counts)], pa.binary()),
             _join(pa.ListArray.from_arrays(pa.array([0, len(listed)], pa.int32()), listed))],
            ["shard", "documents", "offsets", "columns", "counts", "words"])


def _deal_words(buckets: int):
    """Cut each shard's words, ordered by hash, into one slice per bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, shard in enumerate(batch.column(0).to_pylist()):
                words = _split(batch.column(1).slice(i, 1)).flatten()
                hashes = np.concatenate([_word_hashes(piece) for piece in texts(words)] or [np.zeros(0, np.uint64)])
                bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
                present, begins = np.unique(bucket, return_index=True)
                offsets = pa.array(np.append(begins, len(words)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(present), pa.array(np.full(len(present), shard)), _join(pa.ListArray.from_arrays(offsets, words))],
                    ["bucket", "shard", "words"])

    return run


def _number_words(bucket: pa.Table) -> pa.Table:
    """Number a bucket's distinct words; each shard gets its words' numbers, and one row lists the words."""
    slices = _split(pa.concat_arrays(bucket.column("words").chunks))
    encoded = slices.flatten().dictionary_encode()
    number = bucket.column("bucket")[0].as_py()
    ids = encoded.indices.to_numpy().astype(np.int64) + (number << 32)
    ends = np.cumsum(pc.list_value_length(slices).to_numpy())
    packed = [part.tobytes() for part in np.split(ids, ends[:-1])]
    listed = pa.ListArray.from_arrays(pa.array([0, len(encoded.dictionary)], pa.int32()), encoded.dictionary)
    return pa.table({
        "bucket": pa.array([number] * (len(packed) + 1), pa.int32()),
        "shard": pa.array(bucket.column("shard").to_pylist() + [None], pa.int64()),
        "ids": pa.array(packed + [None], pa.binary()),
        "words": pa.chunked_array([pa.nulls(len(packed), pa.binary()), _join(listed)])})


def _renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each shard's own column numbers by those of the dictionary, and sum up its rows."""
    for batch in batches:
        for i in range(batch.num_rows):
            documents, offsets, columns, counts, ids = (column.slice(i, 1) for column in batch.columns)
            known = np.frombuffer(b"".join(ids[0].as_py() or []), np.int64)
            at = np.frombuffer(offsets[0].as_py(), np.int64)
            sums = np.concatenate([[0], np.cumsum(np.frombuffer(counts[0].as_py(), np.int32), dtype=np.int64)])[at]
            whole = pa.array([0, len(at) - 1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [documents, *(pa.ListArray.from_arrays(whole, pa.array(np.diff(x))) for x in (sums, at)), offsets,
                 pa.array([known[np.frombuffer(columns[0].as_py(), np.int32)].tobytes()], pa.binary()), counts],
                ["documents", "n_words", "n_distinct", "offsets", "columns", "counts"])


def term_matrix(docs: DataFrame, document: Column, space: Workspace) -> tuple[DataFrame, DataFrame]:
    """The document-term matrix of ``text`` and its dictionary.

    The matrix has one row per shard: ``documents`` (the struct ``document`` of
    each), their row sums ``n_words`` and numbers of entries ``n_distinct``, and
    as packed integers ``offsets`` (64 bit, where each document's entries begin),
    ``columns`` (64 bit) and ``counts`` (32 bit). The dictionary has ``id`` and
    ``word``. A word is a run of non-blank characters, case counts.
    """
    rows = docs.select("text", document.alias("document"))
    kind = rows.schema["document"].dataType.simpleString()
    shards = space.table(rows.mapInArrow(
        _build_shards, f"shard long, documents array<{kind}>, offsets binary, columns binary, counts binary, words binary"))
    total = shards.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    buckets = -(-total // BYTES_PER_BUCKET) or 1
    numbered = space.table(
        shards.select("shard", "words").filter("octet_length(words) > 0")
        .mapInArrow(_deal_words(buckets), "bucket int, shard long, words binary")
        .groupBy("bucket").applyInArrow(_number_words, "bucket int, shard long, ids binary, words binary"))
    ids = (numbered.filter("shard is not null").groupBy("shard")
           .agg(F.array_sort(F.collect_list(F.struct("bucket", "ids"))).alias("parts")).select("shard", F.col("parts.ids").alias("ids")))
    matrix = (shards.drop("words").join(ids, "shard", "left").select("documents", "offsets", "columns", "counts", "ids")
              .mapInArrow(_renumber, f"documents array<{kind}>, n_words array<long>, n_distinct array<long>, "
                                     "offsets binary, columns binary, counts binary"))
    dictionary = numbered.filter("shard is null").select(
        "bucket", F.posexplode(F.split(F.decode("words", "UTF-8"), " ")).alias("i", "word")).select(
        (F.shiftleft(F.col("bucket").cast("long"), 32) + F.col("i")).alias("id"), "word")
    return matrix, dictionary


def _failures(docs: DataFrame, space: Workspace) -> DataFrame:
    """(doc_id, part, failed): a bit per filter that the document fails, the first filter's lowest."""
    text = F.col("text")
    document = F.struct(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.xxhash64(text).alias("high"), F.xxhash64(F.lit(1), text).alias("low"),
        (F.char_length(F.regexp_replace(text, "[^A-Z]+", "")) * 100 > F.char_length(text) * MAX_CAPITAL_PERCENT).alias("capitals"),
        text.rlike(SYMBOLS).alias("symbols"))
    matrix, _ = term_matrix(docs, document, space)
    # Spark itself lays out the rows: a second Python step in the same tasks would double their Python workers.
    rows = space.table(matrix.select(F.inline(F.arrays_zip("documents", "n_words", "n_distinct"))).select("documents.*", "n_words", "n_distinct"))
    copied = rows.groupBy("high", "low").agg(F.min("doc_id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n")
    tests = [F.col("n_words") < MIN_WORDS, F.col("n_distinct") * 100 < F.col("n_words") * MIN_DISTINCT_PERCENT,
             F.col("capitals"), F.col("symbols"), F.coalesce(F.col("doc_id") > F.col("original"), F.lit(False))]
    failed = sum((F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests)), F.lit(0))
    return rows.join(copied, ["high", "low"], "left").select("doc_id", "part", failed.alias("failed"))


def _outcomes() -> pa.Table:
    """What happens at each step of each order to a document that fails a given set of filters."""
    rows = []
    for failed in range(1 << len(FILTERS)):
        fails = {f for i, f in enumerate(FILTERS) if failed >> i & 1}
        for order in permutations(FILTERS):
            for step, name in enumerate(order, 1):
                gone = not fails.isdisjoint(order[:step - 1])
                rows.append({
                    "failed": failed, "filter_order": "".join(order), "step": step, "filter": name,
                    "kept": fails.isdisjoint(order[:step]), "removed": name in fails and not gone,
                    "redundant": name in fails and gone, "unique_fails": fails == {name}})
    return pa.Table.from_pylist(rows, pa.schema([
        ("failed", pa.int32()), ("filter_order", pa.string()), ("step", pa.int32()), ("filter", pa.string()),
        *((c, pa.bool_()) for c in ("kept", "removed", "redundant", "unique_fails"))]))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count what five filters remove, per source and for each of their 120 orders.

    A document fails A with under 50 words, B if under 65 % of its words are
    distinct, C if over 5 % of its characters are capitals A-Z, D if it holds
    one of ``#$%&*|``, and E if a document with a smaller doc_id has the same text.

    Returns one row per part (source; null: empty), filter_order and step: kept
    after the step, removed by it, redundant (fails it but was gone already),
    unique_fails (fails only it), good_lost and toxic_lost (removed here and
    labelled so), and shapley (removed by this filter, summed over all orders).
    Null texts count as empty. Repeated rows count each and are no copies of each
    other. Without documents there are no rows. Other columns are ignored.
    """
    with workspace(docs.sparkSession, "filter_audit") as space:
        failures = _failures(docs.select(
            F.col("doc_id").cast("long"), F.col("source").cast("string"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")), space)
        judged = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
            F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
        groups = space.table(failures.join(judged, "doc_id", "left").groupBy("part", "failed").agg(
            F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))
        outcomes = F.broadcast(docs.sparkSession.createDataFrame(_outcomes()))  # a fixed size: 19,200 rows

        def total(happens: str, of: str = "docs") -> Column:
            return F.sum(F.when(F.col(happens), F.col(of)).otherwise(0))

        counted = groups.join(outcomes, "failed").groupBy("part", "filter_order", "step", "filter").agg(
            *(total(c).alias(c) for c in ("kept", "removed", "redundant", "unique_fails")),
            total("removed", "good").alias("good_lost"), total("removed", "toxic").alias("toxic_lost"))
        return space.result(counted.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filters' audit over the ``documents`` table and its ``labels``."""
    return audit_filters(*(spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "labels")))
