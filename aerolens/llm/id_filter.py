"""A bitmap of document ids that spares most other texts a shuffle before an exact join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 24  # fixed: 2 MB whatever the number of ids


def id_slot() -> Column:
    """The slot of a row's ``doc_id``."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))


def id_filter(ids: DataFrame) -> np.ndarray:
    """Bitmap of the slots of all ``doc_id`` in ``ids``. Other ids may share a slot, so a join must follow."""
    bits = np.zeros(SLOTS // 8, np.uint8)
    slot = id_slot() + 1  # these functions count buckets and bits from 1
    for row in (ids.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toLocalIterator()):
        at = (row.bucket - 1) * len(row.bits)
        bits[at:at + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return bits


def may_hold(bits: np.ndarray, slots: pa.Array) -> pa.Array:
    """Whether each slot is set."""
    at = slots.to_numpy()
    return pa.array((bits[at >> 3] >> (at & 7)) & 1 > 0)


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, text) of the documents in ``ids`` (unique doc_id); few other texts are shuffled."""
    wanted = docs.sparkSession.sparkContext.broadcast(id_filter(ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select([0, 1]).filter(may_hold(wanted.value, batch.column(2)))

    likely = docs.select("doc_id", "text", id_slot().alias("slot")).mapInArrow(run, "doc_id long, text string")
    return likely.join(ids.select("doc_id"), "doc_id", "left_semi")
