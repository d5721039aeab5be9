"""Declared schemas of the stored tables and a reader for a folder of Parquet tables.

Every schema is declared, never inferred: the request table's columns are mostly free
text, and a declared schema also keeps the Parquet scan to the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from logspark.profile import SiteProfile


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


S, L, I = StringType(), LongType(), IntegerType()

LINES = _schema(("file", S), ("line_no", L), ("value", S))

REQUEST_LOG = _schema(
    ("id", L), ("t", L), ("method", S), ("path", S), ("status", I), ("referrer", S),
    ("requisite", I), ("rogue", I), ("robot", S), ("gip_country", S), ("gip_city", S),
    ("ipnr", S), ("fqn", S), ("agent", S), ("size", L), ("load_id", L),
)
REQUEST_COLUMNS = [f.name for f in REQUEST_LOG.fields]

LEGACY_LOG = _schema(
    ("id", L), ("t", S), ("method", S), ("path", S), ("status", I), ("referrer", S),
    ("rogue", I), ("robot", S), ("ipnr", S), ("agent", S), ("size", S),
)

HOST_NAMES = _schema(("ipnr", S), ("fqn", S))

GEO_RANGES = _schema(("ip_lo", L), ("ip_hi", L), ("country_code", S), ("country_code3", S), ("city", S))

LOAD_HISTORY = _schema(("load_id", L), ("t_load_start", L), ("t_load_end", L), ("max_t_at_load_start", L))

SITE_RULES = _schema(("kind", S), ("value", S), ("label", S))

SCHEMAS = {
    "access_lines": LINES,
    "archive_lines": LINES,
    "legacy_lines": LINES,
    "request_log": REQUEST_LOG,
    "legacy_log": LEGACY_LOG,
    "host_names": HOST_NAMES,
    "geo_ranges": GEO_RANGES,
    "load_history": LOAD_HISTORY,
    "site_rules": SITE_RULES,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``{folder}/{name}.parquet`` (a file or a folder of parts)."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


class Tables:
    """The tables of one folder, read lazily by name: ``Tables(spark, folder).request_log``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def profile(self) -> SiteProfile:
        """The site profile read from the folder's ``site_rules`` table."""
        return SiteProfile.from_table(self.site_rules)
