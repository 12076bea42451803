"""Archived link snapshots: one 'url;' line per link, one snapshot per timestamped name.

A snapshot is written as a folder named 'liens_annonces_Y-M-D-h-m-s-u.txt'
holding the text part files of a distributed write, so no single task ever
gathers the whole link set; reading takes the snapshot name from each file's path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SNAPSHOT_PREFIX = "liens_annonces_"
_TIME_RE = r"([0-9]+)-([0-9]+)-([0-9]+)-([0-9]+)-([0-9]+)-([0-9]+)-([0-9]+)\."


def file_time(name: Column, extension: str = "txt") -> Column:
    """Instant of a file name ending 'Y-M-D-h-m-s-u.<extension>' (unpadded parts,
    u microseconds, so u=852 is 0.000852 s); NULL when the name does not parse."""
    pattern = _TIME_RE + extension + "$"

    def part(i):
        return F.regexp_extract(name, pattern, i).try_cast("bigint")
    micros = part(7)
    secs = (part(6).cast("decimal(20,6)") + micros.cast("decimal(20,6)") / F.lit(1000000)).cast("decimal(16,6)")
    ts = F.try_make_timestamp_ntz(part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
                                  part(4).cast("int"), part(5).cast("int"), secs)
    return F.when(name.rlike(pattern) & (micros < 1000000), ts)


def snapshot_time(name: Column) -> Column:
    """Instant of a snapshot file name ending 'Y-M-D-h-m-s-u.txt'."""
    return file_time(name, "txt")


def snapshot_name(ts: dt.datetime, prefix: str = SNAPSHOT_PREFIX) -> str:
    return f"{prefix}{ts.year}-{ts.month}-{ts.day}-{ts.hour}-{ts.minute}-{ts.second}-{ts.microsecond:06d}.txt"


def line_url(line: Column) -> Column:
    """A line's url: without its ';' and the white space around both."""
    return F.regexp_replace(line, r"^\s+|\s*;?\s*$", "")


def latest_snapshot_links(snapshots: DataFrame) -> DataFrame:
    """Distinct urls of the snapshot(s) with the greatest time, trailing ';' and
    surrounding white space removed, empty lines dropped."""
    newest = snapshots.agg(F.max(snapshot_time(F.col("file_name")))).scalar()  # reads the names only
    lines = snapshots.withColumn("snapshot_ts", snapshot_time(F.col("file_name"))).where(F.col("snapshot_ts") == newest)
    return lines.select(line_url(F.col("line")).alias("url"), "snapshot_ts").where(F.col("url") != "").distinct()


def write_snapshot(links: DataFrame, archive_dir: str, ts: dt.datetime, prefix: str = SNAPSHOT_PREFIX) -> str:
    """Write one 'url;' line per distinct url as snapshot `ts`; returns its path.
    The write always happens, replacing a snapshot of the same name."""
    path = f"{archive_dir.rstrip('/')}/{snapshot_name(ts, prefix)}"
    links.select(F.concat(F.col("url"), F.lit(";")).alias("value")).distinct().write.mode("overwrite").text(path)
    return path


def read_snapshot_archive(spark: SparkSession, archive_dir: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """(file_name, line) of every snapshot under the archive folder."""
    df = spark.read.option("recursiveFileLookup", "true").text(archive_dir)
    name = F.regexp_extract(F.col("_metadata.file_path"), rf"({prefix}[^/]*\.txt)", 1)
    return df.select(name.alias("file_name"), F.col("value").alias("line"))


def time_on_market(snapshots: DataFrame, prices: DataFrame) -> DataFrame:
    """Each link's first and last snapshot, how many hold it, and when it was withdrawn: the
    first snapshot after its last.  prices: a listing's prices by lien and export; the first
    and last of them are its first and last price.

    Links with a '?' and files whose name has no time are left out; files of one time are one snapshot."""
    read = snapshots.select(snapshot_time(F.col("file_name")).alias("at"), line_url(F.col("line")).alias("url")).where("at is not null")
    times = read.select("at").distinct()  # a row for each snapshot
    next_ = times.select(F.col("at").alias("last_seen"), F.lead("at").over(Window.orderBy("at")).alias("withdrawn_at"))
    held = read.where((F.col("url") != "") & ~F.col("url").contains("?")).distinct()
    seen = held.groupBy("url").agg(F.min("at").alias("first_seen"), F.max("at").alias("last_seen"), F.count(F.lit(1)).alias("snapshots"))
    order = F.struct("exported_at", "export_file")
    asked = prices.groupBy(F.col("lien").alias("url")).agg(F.min_by("prix", order).alias("first_prix"), F.max_by("prix", order).alias("last_prix"))
    return seen.join(next_, "last_seen", "left").join(asked, "url", "left").select(
        "url", "first_seen", "last_seen", "withdrawn_at", "snapshots", "first_prix", "last_prix")


# DuckDB statement over link_snapshot (registered as a view under its own name)
# stating what latest_snapshot_links returns; tests compare the job with it.
_SQL_PART = "TRY_CAST(regexp_extract(file_name, '" + _TIME_RE + "txt$', {i}) AS BIGINT)"
LATEST_SNAPSHOT_LINKS_SQL = f"""
WITH files AS (
  SELECT file_name, CASE WHEN {_SQL_PART.format(i=7)} < 1000000 THEN
    TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d.%06d', {_SQL_PART.format(i=1)}, {_SQL_PART.format(i=2)},
                    {_SQL_PART.format(i=3)}, {_SQL_PART.format(i=4)}, {_SQL_PART.format(i=5)},
                    {_SQL_PART.format(i=6)}, {_SQL_PART.format(i=7)}) AS TIMESTAMP) END AS snapshot_ts
  FROM (SELECT DISTINCT file_name FROM link_snapshot)),
newest AS (SELECT * FROM files WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM files))
SELECT DISTINCT url, snapshot_ts FROM (
  SELECT regexp_replace(l.line, '^\\s+|\\s*;?\\s*$', '', 'g') AS url, n.snapshot_ts
  FROM link_snapshot l JOIN newest n ON l.file_name = n.file_name)
WHERE url <> ''
"""

# What time_on_market returns, after a WITH that defines listing_prices.
TIME_ON_MARKET_SQL_BODY = f"""
files AS (
  SELECT file_name, CASE WHEN {_SQL_PART.format(i=7)} < 1000000 THEN
    TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d.%06d', {_SQL_PART.format(i=1)}, {_SQL_PART.format(i=2)},
                    {_SQL_PART.format(i=3)}, {_SQL_PART.format(i=4)}, {_SQL_PART.format(i=5)},
                    {_SQL_PART.format(i=6)}, {_SQL_PART.format(i=7)}) AS TIMESTAMP) END AS taken
  FROM (SELECT DISTINCT file_name FROM link_snapshot)),
seen AS (
  SELECT url, min(taken) AS first_seen, max(taken) AS last_seen, count(DISTINCT taken) AS snapshots
  FROM (SELECT regexp_replace(l.line, '^\\s+|\\s*;?\\s*$', '', 'g') AS url, f.taken FROM link_snapshot l JOIN files f USING (file_name) WHERE f.taken IS NOT NULL)
  WHERE url <> '' AND NOT contains(url, '?') GROUP BY url)
SELECT url, first_seen, last_seen, (SELECT min(taken) FROM files WHERE taken > last_seen) AS withdrawn_at, snapshots,
  (SELECT arg_min(prix, (exported_at, export_file)) FROM listing_prices p WHERE p.lien = url) AS first_prix,
  (SELECT arg_max(prix, (exported_at, export_file)) FROM listing_prices p WHERE p.lien = url) AS last_prix
FROM seen
"""
