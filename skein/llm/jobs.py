"""The operators of this package applied to the tables of a folder, with the parameters used in
production. Every job reads its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm import exact_duplicates as exact
from skein.llm import filter_audit, importance, jaccard_join, language_profiles, lexical_search, mixing, piece_viterbi, suffix_tree, token_counts, token_files
from skein.runtime import run_folder, table


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names.
    It is read here once and travels with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document under a suffix tree learnt from six sevenths of them."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = suffix_tree.score_documents(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates to which each document belongs."""
    return jaccard_join.near_duplicates(table(spark, tables_dir, "documents"))


def piece_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as piece ids, with its number of pieces and whether they decode to its text."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = piece_viterbi.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "decodes", "piece_ids")


def piece_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 4,096."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact.exact_duplicates(table(spark, tables_dir, "documents"), keep="largest")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files and list them from those files."""
    folder = run_folder(spark, "tokens")
    files = token_files.write_token_files(table(spark, tables_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(files, folder)


def quality_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that importance resampling draws towards those labelled good."""
    return importance.select_by_importance(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1 takes of each document."""
    mixed = mixing.mix_sources(table(spark, tables_dir, "documents"), weights=(5, 2, 1), max_repeats=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document by profiles learnt from two thirds of them."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = language_profiles.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove of all documents, in all their orders."""
    return filter_audit.audit_filters(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
