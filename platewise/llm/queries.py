"""Ready-to-run corpus jobs: each takes a session and a folder of tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm import (bpe, compact_windows, conversation_trie, hard_negatives, jaccard_join, language_id, outliers, packing,
                           sharding, suffix_index, templates, toxicity, url_rules)
from platewise.llm.storage import saved
from platewise.sources.tables import read_table

SHARDS = 24
SEQUENCE_TOKENS = 4096

#: Hosts and paths that are judged by hand; they hold for subdomains too.
SITE_RULES = [
    url_rules.host_rule("com", "/", "allow"), url_rules.host_rule("example.com", "/en/", "block"),
    url_rules.host_rule("www.example.com", "/en/", "allow"), url_rules.host_rule("net", "/es/", "block"),
    url_rules.host_rule("net", "/fr/", "block"),
]


def _fold(doc_id: str = "doc_id"):
    """A third of all documents, by id, is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place every document in one of 24 shards of nearly equal bytes."""
    placed = sharding.shard(read_table(spark, root, "documents", ["doc_id", "text"]), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def find_benchmark_questions(spark: SparkSession, root: str) -> DataFrame:
    """List the benchmark questions that documents hold, with other numbers or names too."""
    return templates.find_questions(read_table(spark, root, "documents", ["doc_id", "text"]),
                                    read_table(spark, root, "benchmark", ["item_id", "text"]))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document, and whether it passes as ordinary text of its language and source."""
    return outliers.reject_outliers(read_table(spark, root, "documents", ["doc_id", "text", "lang", "source"]))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose three-word shingles agree by 90 percent or more."""
    return jaccard_join.link_similar(read_table(spark, root, "documents", ["doc_id", "text"]), size=3, percent=90)


def remove_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Strip every document of 50-byte strings that a document with a smaller id has too."""
    return suffix_index.remove_repeats(read_table(spark, root, "documents", ["doc_id", "text"]), length=50)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """List the passages of 50 words or more that nearly repeat one of an earlier document."""
    return compact_windows.repeated_passages(read_table(spark, root, "documents", ["doc_id", "text"]))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document's tokens into sequences of 4096."""
    return packing.pack(read_table(spark, root, "documents", ["doc_id", "text"]), tokenizer_file(), SEQUENCE_TOKENS)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language; documents of the held-out fold are never learned from."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    model = language_id.train(docs.where(~_fold()))
    return language_id.identify(docs.withColumn("held_out", _fold()), model, ["doc_id", "held_out"])


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's toxicity; labels of the held-out fold are never learned from."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    labels = read_table(spark, root, "labels", ["doc_id", "toxic"]).where(~_fold())
    # The sample is bounded, so every task can have it and no text is shuffled.
    machine = toxicity.train(docs.join(F.broadcast(toxicity.sampled_labels(labels)), "doc_id"))
    return toxicity.score(docs.withColumn("held_out", _fold()), machine, ["doc_id", "held_out"])


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its address."""
    pages = read_table(spark, root, "pages", ["page_id", "url"])
    return url_rules.judge(pages, [*SITE_RULES, *url_rules.UNWANTED_SITES], ["page_id"])


def branched_conversations(turns: DataFrame, every: int = 20, most: int = 3) -> DataFrame:
    """Let conversations branch off from a common one, as chats do that were edited or asked again.

    The first up to ``most`` turns, by a hash of the id, come from the latest
    conversation before whose id is a multiple of ``every``.
    """
    conv_id = F.col("conv_id")
    stems = turns.where(conv_id % every == 0).select(conv_id.alias("stem"), F.slice("turns", 1, most).alias("start"))
    count = (F.crc32(conv_id.cast("string")) % (most + 1)).cast("int")
    own = F.slice("turns", count + 1, F.greatest(F.size("turns"), F.lit(1)))
    start = F.slice(F.coalesce("start", F.array().cast("array<string>")), F.lit(1), count)
    return (turns.withColumn("stem", conv_id - conv_id % every).join(stems, "stem", "left")
            .select("conv_id", F.concat(start, own).alias("turns")))


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """List every shared start of branching conversations, with the tokens that storing it once saves."""
    turns = saved(conversation_trie.turn_ids(read_table(spark, root, "conversations", ["conv_id", "turn", "role", "text"])), "turns")
    return conversation_trie.build(branched_conversations(turns))


def mine_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """For every hundredth vector and its nearest rows of the same label, find the hard negatives.

    A seventh of the labels is shifted by one, so that near rows of other labels exist.
    """
    vectors = read_table(spark, root, "embeddings", ["vec_id", "label", "embedding"])
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document's tokens and decode them again; both results are given by their hashes."""
    encoded = bpe.encode(read_table(spark, root, "documents", ["doc_id", "text"]), tokenizer_file()).drop("text")
    return bpe.decode(encoded, tokenizer_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
