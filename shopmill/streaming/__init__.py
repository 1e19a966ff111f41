"""Structured Streaming jobs that update tables incrementally as documents and files arrive.

Each job takes a stream and a warehouse and returns an unstarted writer. Call `start()` to run it
indefinitely, or pass it to `run_available_now` to process the available data and stop. The
accompanying `(spark, data_dir)` query replays a dataset through the job and returns the table.

Records can arrive weeks late and must still be counted, so no watermark drops them. Rows are
deduplicated against a partitioned state table, and each micro-batch reads and updates only the
affected data.
"""
