"""The text and vector jobs over the corpus tables, one function ``(spark, data_dir) -> DataFrame`` each.

Jobs that need a public tokenizer take the folder with its files as ``tokenizers``,
by default the one that the environment variable TOKENIZER_DIR names. Only the
driver reads the file; tasks get its content.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netframe.llm import (
    best_fit, byte_pairs, disclosure, hard_negatives, language_parsing, line_labels, near_copies, reply_trees, samples,
    subword_classifier, token_counts, url_terms, vector_caps, word_runs,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def content_lines(spark: SparkSession, data_dir: str, examples: int = 1000) -> DataFrame:
    """Which documents are mostly content rather than boilerplate, with the base statistics of each text.

    The line model learns from at most ``examples`` documents with a quality label.
    """
    docs = _table(spark, data_dir, "documents")
    labelled = samples.labelled_texts(docs, _table(spark, data_dir, "labels"), "doc_id", "quality", examples)
    verdict = line_labels.quality(F.col("text"), line_labels.fit(labelled))
    return docs.select("doc_id", verdict.alias("verdict")).select("doc_id", "verdict.*")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Checksums of all conversations after formatting them as chat training text."""
    return reply_trees.digests(reply_trees.conversations(reply_trees.reply_chain(turns)))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with one label whose cosine is 0.93 or more."""
    return vector_caps.near_vectors(_table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_copies.near_copies(_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into training sequences of at most 4096 tokens."""
    return best_fit.pack(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))


def quality_scores(spark: SparkSession, data_dir: str, examples: int = 3000) -> DataFrame:
    """Quality score of every document, learned from at most ``examples`` labelled ones outside the held-out third."""
    docs, fold = _table(spark, data_dir, "documents"), samples.crc_remainder(F.col("doc_id"), 3)
    labels = _table(spark, data_dir, "labels").filter(fold != 1)
    model = subword_classifier.fit(samples.labelled_texts(docs, labels, "doc_id", "quality", examples))
    scored = docs.select("doc_id", (fold == 1).alias("held_out"), subword_classifier.probability(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Checksums of every document's token ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    docs = _table(spark, data_dir, "documents")
    return docs.select("doc_id", byte_pairs.round_trip(F.col("text"), ranks).alias("r")).select("doc_id", "r.*")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context of ``limit`` tokens."""
    counts = token_counts.count_tokens(F.col("text"), tokenizer_file("byte_bpe_50k.json", tokenizers))
    return (_table(spark, data_dir, "documents").select("doc_id", counts.alias("c")).select("doc_id", "c.*")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_languages(spark: SparkSession, data_dir: str, examples: int = 32) -> DataFrame:
    """Language of every document, learned from at most ``examples`` labelled ones outside the held-out quarter."""
    docs, fold = _table(spark, data_dir, "documents"), samples.crc_remainder(F.col("doc_id"), 4)
    labelled = samples.labelled_texts(docs, docs.filter(fold != 2), "doc_id", "lang", examples)
    answer = language_parsing.identify(F.col("text"), language_parsing.fit(labelled))
    return docs.select("doc_id", (fold == 2).alias("held_out"), answer.alias("a")).select("doc_id", "held_out", "a.*")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, and words that reveal it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    marked = disclosure.personal_spans(docs).drop("text")
    counts = [F.size(F.filter("_base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{name}")
              for kind, name in enumerate(disclosure.KINDS[:4])]
    return marked.select("doc_id", *counts, F.sha2(disclosure.written("_base").cast("binary"), 256).alias("base_sha256"),
                         disclosure.written("_spans").alias("spans"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """How many stretches of words repeat periodically in each document, the one with most repeats, and checksums.

    ``runs_sha256`` covers the start, length and period of every stretch, and
    ``collapsed_sha256`` the text with each stretch cut to its first period.
    """
    found = docs.select("doc_id", word_runs.word_runs(F.col("text")).alias("r")).select("doc_id", "r.*")
    best = F.reduce(F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))), F.get("runs", F.lit(0)),
                    lambda a, b: F.when(a["length"] * b["period"] >= b["length"] * a["period"], a).otherwise(b))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]),
                                                                F.lit("\n"))), "")
    return (found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                         F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
                         F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "best.*", F.floor(F.expr("1000 * best.length div best.period")).alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))


#: Hosts with the beginnings of paths that are blocked (False) or allowed (True), subdomains included.
SITE_RULES = {"net/": False, "example.net/en/": True, "example.com/de/": False, "org/fr/": True}


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by the site rules and else by the words in it."""
    return (_table(spark, data_dir, "pages").select("page_id", url_terms.judge(F.col("url"), SITE_RULES).alias("v"))
            .select("page_id", "v.*"))


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector, for training an embedding model with contrastive loss."""
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)
