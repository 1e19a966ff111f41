"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

SYLLABLES = "ka lo mi ne su ta ri po an el é ñu 中".split()

# Column names that the operators use internally or in their output.
CLASHING_COLUMNS = (
    """row row_hash text_hash id unnamed group fingerprint score statistics spans
    tree block start length ids item_id similarity host path rule verdict blocked shape _salt
    label quality n_tokens part offset""".split()
)

Rows = list[tuple[int | None, str | None]]


def generate_text(num_words: int, seed: int) -> str:
    """Generate sentences and lines of synthetic words. Different seeds give unrelated texts."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 9, 3], k=num_words)
    return "".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + sep for sep in separators
    )


def generate_edge_case_rows() -> Rows:
    """Generate normal, null, empty, very long and duplicate documents, some with null or shared IDs."""
    return [
        *(
            (doc_id, generate_text(20 + 15 * doc_id, doc_id))
            for doc_id in range(10, 30)
        ),
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, "One"),
        (
            5,
            "Ünï 😀 \x00 nul\u00a0and\u2003wide  spaces \n\n it's <|endoftext|> 12 345",
        ),
        (6, generate_text(40_000, 6)),
        (7, "a" * 5_000),
        (8, generate_text(90, 8)),
        (8, generate_text(90, 8)),
        (8, generate_text(70, 80)),
        (None, generate_text(60, 9)),
        (None, generate_text(170, 10)),
        (None, None),
        (-(2**62), generate_text(185, 11)),
    ]


def documents(spark: SparkSession, rows: Rows, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, with extra columns to expose name collisions."""
    extra_columns = dict.fromkeys(CLASHING_COLUMNS, F.lit("other"))
    df = create_df(spark, "doc_id bigint, text string", rows)
    return df.repartition(num_partitions).withColumns(extra_columns)
