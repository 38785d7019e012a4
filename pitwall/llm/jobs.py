"""The text operators as jobs over the tables of a folder, with production settings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import decontamination, divergence, line_dedup, packing, pseudonyms, quality, secrets, simhash, suffix_tree, token_counts, toxicity, vector_codes, vectors
from pitwall.llm.shared import share, table
from pitwall.session import scratch_root

#: Documents with more tokens are too long for one context window.
TOKEN_LIMIT = 512
#: Documents with at least this chance of good quality are worth keeping.
GOOD_ENOUGH = 0.7


def tokenizer_file() -> str:
    """The byte-level BPE of 50,000 tokens in the folder of public tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their SimHash fingerprint and group of near copies."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; one row for each piece."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer_file(), keep_ids=False)
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit.

    Counts are kept for each input folder, so a second run encodes only new content."""
    cache = f"{scratch_root(spark)}/token-counts/{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
    counted = token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file(), cache)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the benchmark items whose passages they hold."""
    found = decontamination.contaminated_spans(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    items = F.array_sort(F.transform("item_ids", lambda x: x.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with their number of near copies of the same label and the group they belong to."""
    return vectors.near_duplicates(table(spark, folder, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with every line that an earlier document or line repeats, exactly or nearly, taken out."""
    return line_dedup.without_repeated_lines(table(spark, folder, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    found = secrets.find(table(spark, folder, "documents"))
    kinds = F.array(*(F.lit(kind) for kind, *_ in secrets.PATTERNS), F.lit("random"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["kind"]), x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("marked", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(i).alias(f"n_{kind}") for i, (kind, *_) in enumerate(secrets.PATTERNS)),
        F.sha2(joined(F.col("marked")), 256).alias("base_sha256"), joined(F.array_sort(F.concat("marked", "unmarked"))).alias("spans"),
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from a tagger fitted on four fifths of the labels."""
    docs, held_out = table(spark, folder, "documents"), share(F.col("doc_id"), 5) == 0
    tagger = toxicity.train(docs, table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score(docs.select("doc_id", "text"), tagger)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced by pseudonyms.

    The key is the setting ``spark.pitwall.pseudonymKey``; without it, every run draws its own."""
    key = spark.conf.get("spark.pitwall.pseudonymKey", None)
    return pseudonyms.pseudonymise(table(spark, folder, "documents"), key.encode() if key else os.urandom(32)).select("doc_id", "text", F.size("replaced").alias("n_replaced"), "replaced")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents scored by language models of nine tenths of them."""
    held_out = share(F.col("doc_id"), 10) == 0
    scored = suffix_tree.score(table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """For every language and source: its distance to the other sources, and the terms it overuses most."""
    return divergence.report(divergence.divergence(table(spark, folder, "documents")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality, from a network fitted on three quarters of the labels."""
    docs, held_out = table(spark, folder, "documents"), share(F.col("doc_id"), 4) == 2
    model = quality.train(docs, table(spark, folder, "labels").where(~held_out))
    scored = quality.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings as codes of 16 bytes, with what the codes lose, and a digest of the codebooks."""
    codes = vector_codes.compress(table(spark, folder, "embeddings"))
    return vector_codes.with_label_errors(codes.rows).select("vec_id", "code", "error", "label_error", F.lit(codes.digest()).alias("codebooks_sha256"))
