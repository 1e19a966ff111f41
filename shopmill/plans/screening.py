"""Pre-load data quality check for missing required values in raw documents."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.operators.validation import split_by_required
from shopmill.parallel import run_in_parallel
from shopmill.plans.ingest import LOADED_SOURCES
from shopmill.schemas import load_schema
from shopmill.sources.datasets import read_dataset
from shopmill.sources.registry import SOURCE_DATASETS
from shopmill.sources.warehouse import Warehouse


class TooManyInvalidRowsError(ValueError):
    """Raised when the fraction of rows missing required values exceeds the allowed threshold."""


def validate_source(
    documents: DataFrame,
    source_name: str,
    warehouse: Warehouse,
    max_bad_share: float | None = None,
) -> DataFrame:
    """Write a source's valid and invalid rows to separate tables and return the invalid rows.

    If the invalid fraction exceeds `max_bad_share`, write only the quarantine for review and raise.
    """
    valid_df, invalid_df = split_by_required(documents, load_schema(source_name))
    quarantined_df = warehouse.save(
        f"screened_{source_name}_quarantine", invalid_df
    ).read()
    if max_bad_share is not None:
        invalid_count = quarantined_df.count()
        total_count = documents.count()
        if invalid_count > max_bad_share * total_count:
            raise TooManyInvalidRowsError(
                f"{invalid_count} of {total_count} {source_name} rows lack required values"
            )
    warehouse.save(f"screened_{source_name}", valid_df)
    return quarantined_df


def quarantine_missing_required(
    spark: SparkSession,
    data_dir: str,
    max_bad_share: float | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Split raw users and transactions into valid and quarantine tables by required values.

    Returns the invalid rows with their `missing_columns`. Nulls and empty strings count as missing;
    whitespace does not. The job fails if a source's invalid fraction exceeds `max_bad_share`.
    """
    warehouse = Warehouse(spark, output_dir)

    def read_and_validate(source_name: str) -> DataFrame:
        documents = read_dataset(spark, data_dir, SOURCE_DATASETS[source_name])
        return validate_source(documents, source_name, warehouse, max_bad_share).select(
            F.lit(source_name).alias("source_name"),
            "doc_id",
            "last_updated",
            "missing_columns",
        )

    tasks = [partial(read_and_validate, source_name) for source_name in LOADED_SOURCES]
    return reduce(DataFrame.union, run_in_parallel(spark, tasks))
