"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps, with the
columns of ``documents``; the last one returns the packed pieces. Every stage is
written before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netframe.llm import best_fit, disclosure, language_parsing, near_copies, queries, samples, subword_classifier
from netframe.operators.iterate import Rounds


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in a language, and name the language of those that have no label.

    Null texts and texts without a letter go. Learned from 32 labelled documents."""
    labels = docs.filter(F.col("lang") != language_parsing.UNKNOWN)
    model = language_parsing.fit(samples.labelled_texts(docs, labels, "doc_id", "lang", 32))
    if not model.languages:
        return docs.filter(language_parsing.has_letter(docs["text"]))
    answer = language_parsing.identify(F.col("doc.text"), model).getField("lang_pred")
    # Exploded, because a filter on a plain column would move below it and parse every text a second time.
    found = (docs.select(F.struct("*").alias("doc")).select("doc", F.explode(F.array(answer)).alias("found"))
             .filter(F.col("found") != language_parsing.UNKNOWN))
    known = F.when(F.col("doc.lang") != language_parsing.UNKNOWN, F.col("doc.lang")).otherwise(F.col("found"))
    return found.select(*[(known if c == "lang" else F.col("doc").getField(c)).alias(c) for c in docs.columns])


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier takes for junk; doubtful ones stay."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = subword_classifier.fit(samples.labelled_texts(docs, labels, "doc_id", "quality", 3000))
    return docs.filter(subword_classifier.probability(docs["text"], model) >= 0.3)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` of every group of near copies; rows may share a ``doc_id``."""
    tables = Rounds(spark, 1, "one-of-each")
    rows = tables.cut(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    groups = near_copies.near_copies(rows.select("row", "doc.text"), "row").select("row", "component_id")
    key = F.col("doc.doc_id").alias("key")
    order = F.struct(F.col("key").isNull().alias("last"), "key", "row")
    first = (groups.join(rows.select("row", key), "row").groupBy("component_id").agg(F.min(order).alias("first"))
             .select("first.row"))
    return rows.join(first, "row", "left_semi").select("doc.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and words that reveal it, inside the texts."""
    clean = disclosure.without_personal_data(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4096; ``best_fit.sequences`` joins the pieces."""
    return best_fit.pack(docs, queries.tokenizer_file("word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near copies", one_of_each),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written below the shared checkpoint folder."""
    tables = Rounds(spark, 1, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = tables.cut(stage(spark, docs, data_dir))
    return docs
