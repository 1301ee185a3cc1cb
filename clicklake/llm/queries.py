"""Corpus jobs: functions of (spark, tables folder) over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm.byte_pairs import encode_and_decode
from clicklake.llm.decontamination import find_contamination
from clicklake.llm.divergence import compare_sources
from clicklake.llm.language import fit_language_field, identify_language
from clicklake.llm.language_model import fit_language_model, score_texts
from clicklake.llm.neighbours import nearest_neighbours
from clicklake.llm.repeated_passages import remove_repeated_passages
from clicklake.llm.repeated_strings import remove_repeated_strings
from clicklake.llm.similarity_join import near_duplicates
from clicklake.llm.token_counts import count_tokens
from clicklake.llm.toxicity import fit_grammar, score_toxicity
from clicklake.llm.whitening import whiten

#: Longest text, in tokens, that fits a training window.
WINDOW_TOKENS = 4096


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(of: int) -> Column:
    """The fold of a document in evaluations, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of each hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), 10)


def token_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it overflows the window."""
    counts = count_tokens(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > WINDOW_TOKENS)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labels is held out."""
    docs = table(spark, folder, "documents")
    grammar = fit_grammar(docs, table(spark, folder, "labels").where(fold(5) != 0))
    return score_toxicity(docs, grammar).select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat an earlier one, and what is left."""
    cut = remove_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"), 13)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most four-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), 4, 85)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document in strings that occur elsewhere, and what is left."""
    cut = remove_repeated_strings(table(spark, folder, "documents"), 400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; a quarter of the labels is held out."""
    docs = table(spark, folder, "documents")
    field = fit_language_field(docs.where(fold(4) != 2))
    return identify_language(docs, field).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    encoded = encode_and_decode(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return compare_sources(table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors on their 16 leading principal components, at unit variance."""
    return whiten(table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each text; a tenth of the documents is held out."""
    docs = table(spark, folder, "documents")
    scored = score_texts(docs, fit_language_model(docs.where(fold(10) != 0)))
    return scored.select("doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
