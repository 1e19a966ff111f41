"""Pipeline that converts raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing the labels
and the benchmark. All stages except the last preserve the columns of `docs`. Null text is treated
as empty, every stage accepts an empty table, and duplicate rows are deduplicated.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.llm.common.corpus import read_table
from shopmill.llm.decontamination import drop_contaminated
from shopmill.llm.packing import pack_documents
from shopmill.llm.quality import drop_low_quality
from shopmill.llm.queries import with_piece_checksums, packing_encoding, quality_model
from shopmill.llm.secret_scan import redact_secrets
from shopmill.llm.simhash import drop_near_duplicates
from shopmill.session import build_session
from shopmill.sources import files
from shopmill.sources.scratch import create_scratch_dir, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model trained on the labels in `sf_dir`."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest ID in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars` if the column exists."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and position in a training sequence."""
    return with_piece_checksums(pack_documents(docs, packing_encoding(spark)))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces.

    Each stage is checkpointed as Parquet under `output_dir` and read back by the next. Rerunning
    with the same `output_dir` resumes after the last completed stage.
    """
    output_dir = output_dir or create_scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint_path = f"{output_dir}/{name}"
        if not files.exists(spark, checkpoint_path):
            staging_path = files.HadoopTemporaryDirectory(
                spark, output_dir, f"draft-{name}"
            ).path
            with scratch_scope():
                stage(spark, docs, sf_dir).write.mode("append").parquet(staging_path)
            files.move(spark, staging_path, checkpoint_path)
        docs = spark.read.parquet(checkpoint_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
