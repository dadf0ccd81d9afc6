"""Column references by exact name.

``F.col('No.')`` reads the dot as a struct field access; quoting the name with
backticks refers to the column literally, whatever characters it holds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """The column called exactly ``name``."""
    return F.col("`" + name.replace("`", "``") + "`")
