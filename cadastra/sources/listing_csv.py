"""Listing export files: the wide CSV the listing extraction writes, one file
per export, named 'annonces_Y-M-D-h-m-s-u.csv' after its export time.

The first column has no header name and holds the row index in the file; it is
read as `seq`.  The files do not tell empty text from missing text: both read
as NULL, as the cleaning jobs expect.  Quoted text may span lines (descriptions hold newlines), so
records are read across lines; each file is one read task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from cadastra.sources.snapshots import file_time

# Columns of an export file after the unnamed row index, in file order.
LISTING_FILE_COLUMNS = (
    "type_bien", "ville", "code_postal", "title", "short_description", "long_description", "lien", "prix",
    "nombre_pieces", "nombre_chambres", "surface_habitable", "surface_terrain", "ref_annonce", "mise_a_jour",
    "etage", "chauffage", "exposition", "annexes", "dependance", "parking", "jardin", "balcon", "ascenseur",
    "proximite", "etiquette_dpe", "consommation_energetique", "etiquette_gpe", "emission_gpe", "date_bilan_dpe",
    "nom_annonceur", "lien_annonceur", "ville_annonceur",
)
AMENITY_FLAGS = ("parking", "jardin", "balcon", "ascenseur", "proximite")
EXPORT_NAME_RE = r"(annonces_[^/=]*\.csv)"
CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def listing_file_schema() -> StructType:
    return StructType([StructField("_c0", StringType())] + [
        StructField(c, IntegerType() if c in AMENITY_FLAGS else StringType()) for c in LISTING_FILE_COLUMNS])


def read_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every export file under `path` as rows of the listing_export shape:
    export_file (the file name), seq (the unnamed first column), the raw text
    columns, the amenity flags as int and exported_at from the file name."""
    raw = (spark.read.options(**CSV_OPTIONS).option("recursiveFileLookup", "true")
           .option("pathGlobFilter", "*.csv").schema(listing_file_schema()).csv(path))
    name = F.regexp_extract(F.col("_metadata.file_path"), EXPORT_NAME_RE, 1)
    return raw.select(
        name.alias("export_file"), F.col("_c0").cast("bigint").alias("seq"), *LISTING_FILE_COLUMNS,
        file_time(name, "csv").alias("exported_at"))


def write_listings_csv(listings: DataFrame, path: str) -> None:
    """Write listing rows (listing_export shape) as export files: one folder per
    export file holding the CSV with the unnamed row-index column first."""
    out = listings.select(F.col("seq").alias(""), *LISTING_FILE_COLUMNS, F.col("export_file"))
    out.repartition("export_file").sortWithinPartitions("export_file", "") \
        .write.mode("overwrite").options(**CSV_OPTIONS).partitionBy("export_file").csv(path)
