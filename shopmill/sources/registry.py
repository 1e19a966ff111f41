"""Registry of sources and the datasets that contain their documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sources with a dedicated dataset. All other sources share `MIXED_DATASET`.
SOURCE_DATASETS = {
    "transaction": "transaction_docs",
    "user": "user_docs",
    "product": "product_docs",
    "ab-test": "ab_test_docs",
}
MIXED_DATASET = "mixed_docs"
CONFIG_NAME = "sources"


def get_source_dataset(source_name: str) -> str:
    """Return the name of the dataset that contains a source's documents."""
    return SOURCE_DATASETS.get(source_name, MIXED_DATASET)


def get_registered_sources(
    configs: DataFrame, config_name: str = CONFIG_NAME
) -> list[str]:
    """Return the distinct sources in the latest configuration named `config_name`, if any."""
    matching_df = configs.where(F.col("name") == config_name)
    (sources,) = matching_df.agg(F.max_by("sources", "inserted_at")).first()
    return sorted(set(sources or ()) - {None})
