"""Each operator applied to its whole table of a folder, with digests of its output."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import benchmark_overlaps
from strata.llm.line_dedup import dedup_lines
from strata.llm.main_text import extract_main_text
from strata.llm.near_dedup import near_duplicates
from strata.llm.personal_data import BASE_KINDS, find_personal_data, span_list
from strata.llm.ranked_search import search
from strata.llm.repeated_phrases import remove_repeated_phrases
from strata.llm.repeated_text import remove_repeats
from strata.llm.segmentation import segment
from strata.llm.stored import new_folder
from strata.llm.token_files import token_index, write_token_files
from strata.llm.toxicity import score_toxicity, train_from_tables
from strata.llm.vector_search import top_k, whole_vectors

HELD_OUT_FOLDS = 5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data spans of every document, with counts and a digest of the base kinds."""
    found = find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    base = found.select("doc_id", "spans", F.filter(
        "spans", lambda s: s["rank"] < len(BASE_KINDS)).alias("base"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in BASE_KINDS]
    return base.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                       span_list(F.col("spans")).alias("spans"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that an earlier document holds, dropped."""
    out = dedup_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the items."""
    return benchmark_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(_table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document written to token-id files, and what the files hold of it."""
    path = new_folder(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return token_index(spark.read.parquet(path))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a model that never saw the held-out fold's labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0
    model = train_from_tables(docs, _table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("spans").alias("n_spans"))


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    out = extract_main_text(_table(spark, folder, "pages"))
    return out.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Best and second-best segmentation of every document, with the round trip."""
    out = segment(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return out.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "scores", "crc32s", "restored")


def vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors, by inner product, of every hundredth vector."""
    vectors = whole_vectors(_table(spark, folder, "embeddings"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without long byte strings that occur more than once in the corpus."""
    out = remove_repeats(_table(spark, folder, "documents"))
    return out.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
                      "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents for every benchmark item by a ranked search over all of them."""
    return search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier place of the corpus holds."""
    out = remove_repeated_phrases(_table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
