"""Access to the platform's input tables, stored as one Parquet dataset each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Input tables of the platform, each read from '<root>/<name>.parquet'.
KNOWN_TABLES = (
    "listing_export",
    "listing_page",
    "link_snapshot",
    "stored_description",
    "land_sale_feature",
    "commune_registry",
    "wiki_triple",
    "indicator_response",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one known input table as it is stored; an unknown name is an error."""
    if name not in KNOWN_TABLES:
        raise ValueError(f"unknown table {name!r}; known tables: {', '.join(KNOWN_TABLES)}")
    return spark.read.parquet(table_path(root, name))


def scan_table(spark: SparkSession, root: str, name: str = "stored_description") -> DataFrame:
    """Every row and column of one named table, repeats kept."""
    return read_table(spark, root, name)


# The default scan: every row and column of the description store.
STORED_DESCRIPTIONS_SQL = "SELECT * FROM stored_description"
