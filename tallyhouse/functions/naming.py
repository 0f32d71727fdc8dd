"""The snake_case naming rule, for column names on the driver and for name columns in data.

Rule: put ``_`` before an ASCII capital that is not the first character when an ASCII lower-case
letter follows it, or when an ASCII lower-case letter or digit precedes it; then turn dots into
``_`` and lower-case every letter. Underscores are never merged and blanks or hyphens stay, so
``trip_Info`` becomes ``trip__info``. Non-ASCII letters are lower-cased but never get an underscore.

The same regular expression is used by Python's ``re`` and by Spark's Java regex engine.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A position that is not the start and sits before "Capital + lower-case", or after "lower-case or digit"
# and before a capital.
SNAKE_BOUNDARY = r"(?s)(?<=.)(?=[A-Z][a-z])|(?<=[a-z0-9])(?=[A-Z])"
_BOUNDARY = re.compile(SNAKE_BOUNDARY)


def snake_case(name: str) -> str:
    """``driver_ID`` -> ``driver_id``, ``transactionRecord`` -> ``transaction_record``."""
    return _BOUNDARY.sub("_", name).replace(".", "_").lower()


def snake_case_col(name: Column) -> Column:
    """The same rule as a Spark expression, for tables that hold names as data."""
    return F.lower(F.replace(F.regexp_replace(name, SNAKE_BOUNDARY, "_"), F.lit("."), F.lit("_")))
