"""Column references by exact name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """A column by its exact name, whatever characters the name holds.

    Series and symbol names come from the data and become column names in wide
    panels; quoting keeps dots, spaces and backticks in them literal.
    """
    return F.col("`" + name.replace("`", "``") + "`")
