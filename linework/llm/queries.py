"""Ready-made corpus jobs of ``(spark, tables_dir)`` over the tables documents, benchmark, labels and conversations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm import decontamination, minhash, packing, passages, phrases, pseudonyms, quality, repeats, token_planes, toxicity, turn_trie, urls
from linework.session import work_dir
from linework.sources.tables import load_table


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored_token_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id planes, read them back and return a checksum of each."""
    path = work_dir(spark, "token-planes")
    token_planes.write_token_planes(load_table(spark, tables_dir, "documents"), path, _vocabulary("byte_bpe_50k.json"), end_id=2)
    return token_planes.read_token_checksums(spark, path)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return their pieces."""
    return packing.pack_documents(load_table(spark, tables_dir, "documents"), _vocabulary("word_bpe_49k.json"), end_id=1)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that share three quarters of their five-word shingles."""
    return minhash.near_duplicates(load_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the benchmark items that occur in each document."""
    return decontamination.find_leaks(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents for toxicity, learning from labels that are not held out."""
    return toxicity.score_documents(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Return all documents with personal values replaced by linked pseudonyms.

    Without a ``key`` it is that of :func:`pseudonyms.secret_key`.
    """
    key = key or pseudonyms.secret_key(spark)
    return pseudonyms.pseudonymise(load_table(spark, tables_dir, "documents").select("doc_id", "text"), key)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents by base rules and by limits of their language and source."""
    return quality.apply_rules(load_table(spark, tables_dir, "documents"))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages that an earlier document has and return a digest of what is left."""
    return passages.drop_repeated_passages(load_table(spark, tables_dir, "documents")).drop("text")


def without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove all copies of long repeated strings and return a digest of what is left."""
    return repeats.drop_repeated_strings(load_table(spark, tables_dir, "documents")).drop("kept")


def shared_beginnings(conversations: DataFrame) -> DataFrame:
    """List all beginnings that conversations share, with what they save and a digest of those that end there.

    ``conversations`` has ``conv_id`` and ``turns``, as :func:`turn_trie.gather_turns` makes them.
    """
    nodes, ends = turn_trie.conversation_trie(conversations)
    digest = F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")
    return nodes.join(turn_trie.end_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"), digest
    )


#: Top-level domains, and languages of a site, with their verdicts.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block all pages by address, first by rules and then by vocabulary."""
    return urls.judge_urls(load_table(spark, tables_dir, "pages"), URL_RULES)


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the 2,000 strongest phrases of each language in all documents."""
    return phrases.mine_phrases(load_table(spark, tables_dir, "documents"))
