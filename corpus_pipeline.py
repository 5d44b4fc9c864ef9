"""From raw documents to token ids: the stages that turn a text corpus into training data.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
other tables, and returns a table. ``run`` writes each stage's result and reads it again, so a
later failure never repeats an earlier stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcards.llm.byte_bpe import RANK_FILE, encode_documents, read_ranks
from riskcards.llm.jaccard_join import similar_documents
from riskcards.llm.mixing import documents_in_mix
from riskcards.llm.quality import THRESHOLD, train_scorer
from riskcards.llm.suffix_dedup import remove_repeated_passages
from riskcards.sources.workspace import shared_dir


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier accepts. Columns stay as they are."""
    return docs.where(train_scorer(docs, sf_dir)("text") >= THRESHOLD)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document (of smallest id) from each group of near duplicates; all others stay.

    Of rows that repeat both id and text, one stays. Rows without an id all stay.
    """
    extra = similar_documents(docs).where("doc_id <> component_id").select("doc_id")
    kept = docs.join(extra, "doc_id", "left_anti").select(docs.columns)
    copies = docs.where("doc_id IS NOT NULL").groupBy("doc_id", F.xxhash64("text")).count().where("count > 1").select("doc_id").distinct()
    if copies.isEmpty():
        return kept
    return kept.join(copies, "doc_id", "left_anti").select(docs.columns).unionByName(
        kept.join(copies, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    )


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages of 50 or more words that stand in an earlier document.

    ``n_chars`` follows the new text. Documents of which nothing is left go.
    """
    cut = remove_repeated_passages(docs, carry=[c for c in docs.columns if c != "text"])
    left = cut.where("n_removed = 0 OR n_removed < n_words")
    new = {"text": F.col("kept_text"), "n_chars": F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col("carried.n_chars"))}
    return left.select(*[new.get(c, F.col("carried")[c]).alias(c) for c in docs.columns])


def sample_to_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents sampled so that sources, languages and topics are less uneven."""
    return documents_in_mix(docs, keep=0.9)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text: ``doc_id, n_tokens, ids``."""
    tokens = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return encode_documents(docs, tokens).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("mixing", sample_to_mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the token ids of what is left."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
