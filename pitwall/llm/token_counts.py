"""Token counts of documents, kept in a table of digests so that no content is encoded twice."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.bpe import encoder


def _version(tokenizer: str) -> str:
    with open(tokenizer, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()[:16]


def _stored_counts(docs: DataFrame, path: str) -> DataFrame:
    spark, schema = docs.sparkSession, "digest binary, n_tokens long"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # no run has stored counts there yet
        return spark.createDataFrame([], schema)


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of their whole text.

    tokenizer: a file that every machine has at this path; see ``bpe.encoder``.
    cache: a folder in shared storage. It holds a table of counts by content digest for each
    version (digest) of a tokenizer file; one run at a time may append to a version.

    Counts already stored are joined. The texts that miss are reduced to one per digest,
    encoded and appended. Content is compared as the tokenizer sees it: NULL is the empty
    text, nothing else is folded, because case and white space change the tokens. Columns of
    ``docs`` named like the new ones are replaced; repeated rows stay repeated."""
    path = f"{cache.rstrip('/')}/{_version(tokenizer)}"
    known = _stored_counts(docs, path)
    content = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(content, 256))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [len(x) for x in encoder(tokenizer)(batch.column("content").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    # copies are dropped within each task first, so a text that many documents share moves once per task
    different = docs.select(digest.alias("digest"), content.alias("content")).dropDuplicates(["digest"])
    different.join(known, "digest", "left_anti").mapInArrow(encode, known.schema).write.mode("append").parquet(path)
    counts = _stored_counts(docs, path).dropDuplicates(["digest"]).select(F.col("digest").alias("_digest"), F.col("n_tokens").alias("_n_tokens"))
    counted = docs.withColumn("n_bytes", F.octet_length(content).cast("long")).withColumn("_digest", digest)
    return counted.join(counts, "_digest").withColumn("n_tokens", F.col("_n_tokens")).drop("_digest", "_n_tokens")
