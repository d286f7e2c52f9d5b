"""Date clean-up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def standardize_date(df: DataFrame, source: str, target: str) -> DataFrame:
    """Zero the time of day of ``source`` keeping its type, and add ``target`` as its calendar date.

    ``to_date`` followed by a cast back keeps a timestamp without time zone
    unzoned (``date_trunc`` would change its type).
    """
    day = F.to_date(source)
    return df.withColumns({source: day.cast(df.schema[source].dataType), target: day})
