"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it kept, and all but the
last return the columns of ``documents``.  Every stage is written as Parquet in
the shared folder before the next one reads it, so lost executors cost one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm.byte_pairs import encode_and_decode
from clicklake.llm.decontamination import find_contamination
from clicklake.llm.id_maps import split_by_id
from clicklake.llm.queries import table, tokenizer_file
from clicklake.llm.repeated_passages import remove_repeated_passages
from clicklake.llm.similarity_join import near_duplicates
from clicklake.llm.toxicity import drop_toxic, fit_grammar
from clicklake.session import work_folder


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that read as toxic, as learned from ``labels``."""
    return drop_toxic(docs, fit_grammar(docs, table(spark, folder, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that of smallest id, of each group of near copies.
    Rows that share an id stay if their texts differ; rows without one stay."""
    groups = near_duplicates(docs).checkpoint()
    copies = groups.where("doc_id != component_id").select("doc_id")
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    # Documents that are no copies and have an id of their own stay as they are, and where they are.
    judged, others = split_by_id(docs, copies.union(repeated))
    kept = judged.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return others.unionByName(kept.select(docs.columns))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has."""
    cut = remove_repeated_passages(docs, 50)
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item."""
    found = find_contamination(docs, table(spark, folder, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return encode_and_decode(docs, tokenizer_file("byte_bpe_50k.json")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the last one's rows."""
    docs, out = table(spark, sf_dir, "documents"), work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
