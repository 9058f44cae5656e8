"""Where airports are: the country of each airport, from the airport list files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import country_from_file


def airport_countries(airport_lists: DataFrame) -> DataFrame:
    """Distinct (airport, country) pairs.

    The country is the slug in the name of a '.csv' list file and the airport
    is the last path segment of each listed link, so joining on the airport
    code matches links that end in '/' + code. One row per listed airport and
    country: small next to any flight or page table.
    """
    return (
        airport_lists.filter(F.col("link").isNotNull())
        .select(F.substring_index("link", "/", -1).alias("airport"), country_from_file("file_name").alias("country"))
        .filter(F.col("country").isNotNull())
        .dropDuplicates()
    )
