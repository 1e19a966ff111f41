"""Default query dates. They are independent of the system clock, so runs are reproducible."""

from datetime import date

# Date of the daily run that ingests the raw documents.
RUN_DATE = date(2024, 5, 8)

# Exclusive end date of the warehouse history.
HISTORY_END = date(2024, 5, 1)

# Models are trained on data written before this date and evaluated on the following month.
TRAINING_END = date(2024, 4, 1)
