"""Pipeline that converts raw documents to token ids in training order.

    quality filtering -> near-duplicate removal -> secret masking -> source mixing -> byte-level BPE

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous
stage. All stages except the last preserve the input columns, regardless of their names.
All columns are nullable, texts are never truncated, and empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.llm.bpe import BytePairCodec
from tilth.llm.jaccard_join import jaccard_join
from tilth.llm.mixing import assign_schedules_round_robin, plan_curriculum
from tilth.llm.plans import SCHEDULES, read_table
from tilth.llm.quality import filter_by_quality
from tilth.llm.secret_scan import SecretScanner, mask_secrets
from tilth.llm.staging import stored
from tilth.llm.words import sanitize_text
from tilth.session import build_session


def drop_poor_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents that pass all quality rules; null and empty texts are dropped."""
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate group (Jaccard >= 0.8 on five-word shingles).

    Duplicate rows are dropped. Texts without words never match and are kept.
    """
    return jaccard_join(docs, words=5, similarity=0.8).one_per_group()


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask all secrets without dropping rows; null texts remain null."""
    return mask_secrets(docs, SecretScanner())


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document up to three times according to its source weight, in training order.

    Null is treated as its own source, duplicate rows are counted separately, and texts
    without words are dropped.
    """
    return plan_curriculum(
        docs, assign_schedules_round_robin(docs, SCHEDULES)
    ).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each text as `token_ids` and flag whether they decode to the same bytes.

    All rows are kept, including duplicates. Null and empty texts produce no token ids.
    """
    encoded_df = docs.select(
        "doc_id", "source", "text", BytePairCodec().round_trip().alias("coded")
    )
    return encoded_df.select(
        "doc_id",
        "source",
        F.col("coded.ids").alias("token_ids"),
        F.size("coded.ids").cast("long").alias("n_tokens"),
        (F.col("coded.decoded") == sanitize_text().cast("binary")).alias("round_trip"),
    )


PIPELINE_STAGES = [
    ("quality_rules", drop_poor_documents),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scans", hide_secrets),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in shared storage."""
    docs = read_table(spark, data_dir)
    for _, stage in PIPELINE_STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to token ids in training order."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
