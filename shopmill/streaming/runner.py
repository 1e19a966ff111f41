"""Streaming document reads, exactly-once micro-batch processing and replay of captured data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shopmill.sources import files
from shopmill.sources.datasets import DATASET_SCHEMAS, read_dataset
from shopmill.sources.scratch import materialize, create_scratch_dir, scratch_scope
from shopmill.sources.table import CommitMarker
from shopmill.sources.warehouse import Warehouse

NUM_REPLAY_BATCHES = 3

StreamingJob = Callable[[DataFrame, Warehouse], DataStreamWriter]


def read_documents_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream raw transactions from the Parquet files in `input_dir`, adding `arrived_at`."""
    return (
        spark.readStream.schema(DATASET_SCHEMAS["transaction_docs"])
        .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
        .parquet(input_dir)
        .withColumn("arrived_at", F.col("_metadata.file_modification_time"))
    )


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, CommitMarker], None],
) -> DataStreamWriter:
    """Return a writer that calls `process_batch` with each micro-batch and its commit marker.

    On restart, Spark retries the unfinished batch with the same batch ID, and tables that already
    committed it skip the write. `process_batch` must therefore write last to the table it reads
    its starting state from. The checkpoint is stored in the warehouse because the two are only
    valid together.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(
                materialize(batch, warehouse.spark),
                CommitMarker(f"stream {name}", batch_id),
            )

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
        .foreachBatch(run_batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the job last ran, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def run_batches_sequentially(
    spark: SparkSession,
    staging_dir: str,
    build_writer: Callable[[str], DataStreamWriter],
) -> None:
    """Move each staged `delivery=*` directory to a landing directory, restarting the job for each."""
    landing_dir = create_scratch_dir(spark, "landing")
    for name in sorted(files.list_dir(spark, staging_dir), key=len):
        if name.startswith("delivery="):
            files.move(spark, f"{staging_dir}/{name}", f"{landing_dir}/{name}")
            run_available_now(build_writer(landing_dir))


def replay(
    documents: DataFrame, batch_number: Column, job: StreamingJob, warehouse: Warehouse
) -> None:
    """Replay captured documents through `job` in `batch_number` order."""
    spark = warehouse.spark
    batched_docs = documents.withColumn("delivery", batch_number)
    with scratch_scope():
        staging_dir = create_scratch_dir(spark, "deliveries")
        batched_docs.write.mode("append").partitionBy("delivery").parquet(staging_dir)
        run_batches_sequentially(
            spark,
            staging_dir,
            lambda path: job(read_documents_stream(spark, path), warehouse),
        )


def replay_dataset(spark: SparkSession, data_dir: str, job: StreamingJob) -> Warehouse:
    """Run `job` over all raw transactions in a new warehouse.

    Rows are batched round-robin, so a record's versions and duplicates may arrive out of order.
    """
    warehouse = Warehouse(spark)
    batch_number = F.pmod(F.monotonically_increasing_id(), F.lit(NUM_REPLAY_BATCHES))
    replay(
        read_dataset(spark, data_dir, "transaction_docs"), batch_number, job, warehouse
    )
    return warehouse
