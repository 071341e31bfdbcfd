"""From raw documents to piece ids of a training mix, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as Parquet and read
again as the next stage's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.exact_duplicates import drop_exact_duplicates
from skein.llm.importance import select_by_importance
from skein.llm.jaccard_join import drop_near_duplicates
from skein.llm.jobs import tokenizer_file
from skein.llm.mixing import apply_mix
from skein.llm.piece_viterbi import encode_documents
from skein.runtime import run_folder, table


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble those labelled good; the others go. Rows that share a ``doc_id``, or
    have none, stay if one of them is chosen."""
    chosen = select_by_importance(docs, table(spark, sf_dir, "labels")).select(F.col("doc_id").alias("_chosen")).distinct()
    return docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("_chosen")), "left_semi")


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by similar shingle sets."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return apply_mix(docs, weights=(5, 2, 1), max_repeats=3)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Identifier, source and piece ids of every document of the mix."""
    encoded = encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", "source", F.size("piece_ids").alias("n_pieces"), "decodes", "piece_ids")


STAGES = [
    ("select quality", select_quality),
    ("remove exact duplicates", remove_exact_duplicates),
    ("remove near duplicates", remove_near_duplicates),
    ("mix to weights", mix_to_weights),
    ("encode pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's rows."""
    docs = table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
