"""The corpus operators applied to whole stored tables.

Each function takes the session and the folder of the tables and returns the
operator's full result with the settings meant for production.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table
from . import alignment, benchmark, licenses, lines, neighbours, packing, passages, pseudonyms, quality, search, sharding, simhash
from . import toxicity as toxic

#: Pseudonyms are linked across tables that use one key.  Set the session's
#: ``pagesift.pseudonyms.key`` to a secret of your own.
KEY_SETTING, KEY = "pagesift.pseudonyms.key", "change-me"


def tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer, by default the byte-level one, in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Texts without runs of lines that occurred before."""
    return lines.drop_repeated_lines(table(spark, root, "documents")).select("doc_id", "text", "removed_lines")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each text repeat passages of earlier texts, and a digest of the rest."""
    return passages.without_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def private_values(spark: SparkSession, root: str) -> DataFrame:
    """Texts with pseudonyms for personal numbers, dates and addresses."""
    return pseudonyms.pseudonymized(table(spark, root, "documents"), spark.conf.get(KEY_SETTING, KEY)).select(
        "doc_id", "text", "replaced")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of each text and the group of texts it is linked with."""
    return simhash.near_duplicates(table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Texts that hold benchmark items, with the edit distance."""
    return benchmark.leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that texts declare."""
    return licenses.licensed(table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of each piece of text in training sequences of 2048 tokens."""
    return packing.packed_texts(table(spark, root, "documents"), tokenizer())


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each text is toxic."""
    return toxic.toxicity(table(spark, root, "documents"), table(spark, root, "labels"))


def quality_selection(spark: SparkSession, root: str) -> DataFrame:
    """Texts drawn for their likeness to those labelled good."""
    return quality.select_quality(table(spark, root, "documents"), table(spark, root, "labels"))


def ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 texts that match each benchmark item best."""
    return search.ranked(table(spark, root, "documents"), table(spark, root, "benchmark"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer go together in each text."""
    return alignment.aligned(table(spark, root, "documents"), tokenizer(), tokenizer("piece_bpe_32k.model"))


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """The place of each text in 40 uniformly shuffled shards of equal row counts, with
    its size and checksum as they arrived there."""
    text = F.coalesce("text", F.lit(""))
    return sharding.uniform_shards(table(spark, root, "documents"), 40, as_stored=True).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
