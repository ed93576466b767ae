"""Token totals by source, language and tokenizer version, kept up to date from changes.

Each committed batch adds signed rows to a store: inserts count up, deletes
count down, and a revised document does both. Totals are the sum over batches,
so no commit reads what is there. An attempt counts once it is listed in the
store's commits, which happens after all its rows are written; of several
complete attempts at a batch, one counts.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ("source", "lang", "tokenizer")
VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
STORE_SCHEMA = "source string, lang string, tokenizer string, docs long, tokens long, batch string, attempt string"


def _encode(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.value.splitlines())}
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            counts = [len(encoding.encode_ordinary(text.as_py() or "")) for text in batch.column(3)]
            yield batch.select([0, 1, 2]).append_column("n_tokens", pa.array(counts, pa.int64()))

    return run


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, source, lang, n_tokens, tokenizer) of every text; a null text has no tokens.

    ``vocabulary`` is a byte-pair rank file, by default ``VOCABULARY`` in the
    folder that TOKENIZER_DIR names. Its file name is the tokenizer version.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    counted = docs.select(F.col("doc_id").cast("long"), "source", "lang", "text").mapInArrow(
        _encode(ranks), "doc_id long, source string, lang string, n_tokens long")
    return counted.withColumn("tokenizer", F.lit(os.path.basename(path)))


def commit_changes(changes: DataFrame, store: str, batch: str) -> None:
    """Add a batch of changes to the store.

    ``changes`` has two structs of source, lang, tokenizer and n_tokens:
    ``before`` is null for a new document, ``after`` for a deleted one. A batch
    that failed halfway, or whose outcome is unknown, can be committed again.
    Rows that repeat count each. Changes without any row are a batch too.
    """
    attempt = uuid.uuid4().hex
    signed = F.explode(F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("state")),
                               F.struct(F.lit(1).alias("sign"), F.col("after").alias("state"))))
    (changes.select(signed.alias("c")).filter("c.state is not null")
     .groupBy(*(F.col(f"c.state.{name}").alias(name) for name in GROUP))
     .agg(F.sum("c.sign").cast("long").alias("docs"), F.sum(F.col("c.sign") * F.col("c.state.n_tokens")).alias("tokens"))
     .withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt)})
     .write.mode("append").parquet(f"{store}/changes"))
    spark = changes.sparkSession
    spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt")).write.mode("append").parquet(f"{store}/commits")


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """(source, lang, tokenizer, docs, tokens) over all batches of the store, without empty groups."""
    rows = spark.read.schema(STORE_SCHEMA).parquet(f"{store}/changes")
    once = (spark.read.schema("batch string, attempt string").parquet(f"{store}/commits")
            .groupBy("batch").agg(F.min("attempt").alias("attempt")))
    return (rows.join(once, ["batch", "attempt"], "left_semi").groupBy(*GROUP)
            .agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).filter("docs <> 0 or tokens <> 0"))
