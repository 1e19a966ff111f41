"""Normalization of free-text user attributes to canonical labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps country aliases found in user documents to their canonical warehouse labels.
COUNTRY_LABELS = {
    "china": "China",
    "vn": "Vietnam",
    "Arabia": "Saudi",
    "america": "U.S.A",
    "America": "U.S.A",
}


def gender_label(text: Column) -> Column:
    """Return `F` if `text` starts with f or F, null if it is null or empty, and `M` otherwise."""
    return F.when(F.substring(text, 1, 1).isin("f", "F"), "F").when(text != "", "M")


def country_label(text: Column) -> Column:
    """Map known country aliases to their canonical labels, leaving other values unchanged."""
    labels = F.map_from_arrays(
        F.lit(list(COUNTRY_LABELS)), F.lit(list(COUNTRY_LABELS.values()))
    )
    return F.coalesce(F.try_element_at(labels, text), text)


def age_band(age: Column) -> Column:
    """Bucket a valid age (1 to 119) by decade; return null otherwise."""
    return F.when(age.between(1, 119), (age - age % 10).cast("int"))
