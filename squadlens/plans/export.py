"""The typed nine-column table the feed exports to a database, and its writer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squadlens.functions.dates import parse_joined
from squadlens.functions.money import parse_money

# Column names of the database table, as the feed's consumers expect them.
EXPORT_COLUMNS = ["Overall_Rating", "Position", "Country", "Name", "Club Name", "Wage", "Value", "joined", "Age"]


def roster_export(clean: DataFrame) -> DataFrame:
    """Nine typed columns from the cleaned roster; money text is parsed first.

    Missing money was filled with `"0"` by cleaning and so exports as 0;
    money text that does not parse exports as null.
    """
    return clean.select(
        F.col("overall").cast(T.IntegerType()).alias("Overall_Rating"),
        F.col("position").alias("Position"),
        F.col("nationality").alias("Country"),
        F.col("name").alias("Name"),
        F.col("club").alias("Club Name"),
        parse_money("wage").cast(T.DecimalType(20, 5)).alias("Wage"),
        parse_money("value").alias("Value"),
        parse_joined("joined").alias("joined"),
        F.col("age").cast(T.IntegerType()).alias("Age"),
    )


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    mode: str = "append",
    max_connections: int = 8,
) -> None:
    """Write a table over JDBC; the caller supplies the URL, table, mode and credentials.

    At most `max_connections` partitions write at once, so a large export does
    not open one connection per partition. Appends are not idempotent: a
    repeated export adds the rows again.
    """
    props = {"numPartitions": str(max_connections)}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    df.write.mode(mode).jdbc(url, table, properties=props)
