"""Schema migrations and backfills of the stored tables.

Each migration is a function from the old table to the new one. Writing is separate
(:func:`write_new`) and always goes to a new location, because overwriting the folder a
plan is still reading deletes its input before the job has read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logspark.operators.classify import backfill_requisite, classify
from logspark.operators.lookups import with_location
from logspark.profile import SiteProfile
from logspark.sources.tables import LEGACY_LOG, REQUEST_COLUMNS, REQUEST_LOG

# placeholders written into the location columns before the location backfill
COUNTRY_PLACEHOLDER = "??"
CITY_PLACEHOLDER = "?" * 18

# text that is an optional sign, digits and an optional fraction, after trimming
_NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?\z"
_EDGE_SPACE = r"^\s+|\s+\z"


def write_new(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Writes ``df`` to ``path``, failing if something is already there."""
    df.write.mode("errorifexists").format(fmt).save(path)


def migrate(before: DataFrame, after: DataFrame, dest: str) -> dict:
    """Writes a migrated table to ``dest`` and compares row counts before and after.

    The count after is taken from what was written, so a row lost on the way shows up.
    """
    write_new(after, dest)
    written = after.sparkSession.read.parquet(dest)
    return reconcile_counts(before, written).first().asDict()


def migrate_add_fqn(legacy_log: DataFrame, hosts: DataFrame) -> DataFrame:
    """Copies each address's host name into the oldest rows; rows with no host name are lost."""
    joined = legacy_log.join(hosts.select("ipnr", "fqn"), "ipnr", "inner")
    return joined.select(
        "id", "t", "method", "path", "status", "referrer", "rogue", "robot", "ipnr", "fqn", "agent", "size"
    )


def reconcile_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows before and after a rewrite and how many were lost."""
    tagged = before.select(F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(
        after.select(F.lit(0).alias("b"), F.lit(1).alias("a"))
    )
    totals = tagged.agg(
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("rows_after"),
    )
    return totals.withColumn("lost", F.col("rows_before") - F.col("rows_after"))


def migrate_add_requisite(legacy_log: DataFrame) -> DataFrame:
    """Adds the static-asset flag to the oldest rows by the backfill rule."""
    return backfill_requisite(legacy_log).select(
        "id", "t", "method", "path", "status", "referrer", "requisite", "rogue", "robot", "ipnr", "agent", "size"
    )


#: Forms of a text time value.
TIME_KINDS = ("integer", "text", "null")


def time_kind(t: Column) -> Column:
    """The form of a text time value, one of :data:`TIME_KINDS`."""
    return F.when(t.isNull(), "null").when(t.rlike(r"^-?[0-9]+\z"), "integer").otherwise("text")


def integer_from_text(col) -> F.Column:
    """Whole number of a text value (fraction cut off), NULL for anything else."""
    trimmed = F.regexp_replace(col, _EDGE_SPACE, "")
    whole = F.regexp_extract(trimmed, r"^([+-]?[0-9]+)", 1)
    return F.when(trimmed.rlike(_NUMBER_TEXT), whole.try_cast("bigint"))


def migrate_conform_types(legacy_log: DataFrame) -> DataFrame:
    """Turns the text ``t`` and ``size`` of the oldest rows into integers, keeping every row."""
    return legacy_log.withColumns(
        {"t": integer_from_text(F.col("t")), "size": integer_from_text(F.col("size"))}
    )


def migrate_add_geo_columns(log: DataFrame) -> DataFrame:
    """Adds placeholder location columns to every row before the location backfill."""
    return log.withColumns(
        {"gip_country": F.lit(COUNTRY_PLACEHOLDER), "gip_city": F.lit(CITY_PLACEHOLDER)}
    ).select(*REQUEST_COLUMNS)


def relocate(log: DataFrame, geo: DataFrame) -> DataFrame:
    """Adds ``new_country`` and ``new_city`` from the current ranges; misses keep the row."""
    return (
        with_location(log, geo, "left")
        .withColumnRenamed("_g_country", "new_country")
        .withColumnRenamed("_g_city", "new_city")
        .drop("_g_country3")
    )


def backfill_geo(log: DataFrame, geo: DataFrame) -> DataFrame:
    """The whole table with country and city recomputed from the current ranges."""
    fresh = relocate(log, geo)
    return fresh.withColumn("gip_country", F.col("new_country")).withColumn("gip_city", F.col("new_city")).select(
        *[c for c in log.columns]
    )


def geo_changes(log: DataFrame, geo: DataFrame) -> DataFrame:
    """Stored rows whose country or city differs from a fresh lookup."""
    fresh = relocate(log.select("id", "ipnr", "gip_country", "gip_city"), geo)
    changed = ~F.col("gip_country").eqNullSafe(F.col("new_country")) | ~F.col("gip_city").eqNullSafe(F.col("new_city"))
    return fresh.filter(changed).select("id", "ipnr", "gip_country", "new_country", "gip_city", "new_city")


def reclassify(log: DataFrame, profile: SiteProfile) -> DataFrame:
    """The whole table with asset, rogue and robot flags recomputed by the current rules."""
    return classify(log, profile)


def reclassify_changes(log: DataFrame, profile: SiteProfile) -> DataFrame:
    """Stored rows whose asset, rogue or robot flag differs from the current rules."""
    cols = log.select("id", "path", "referrer", "ipnr", "fqn", "agent", "requisite", "rogue", "robot")
    renamed = cols.withColumnsRenamed({"requisite": "old_requisite", "rogue": "old_rogue", "robot": "old_robot"})
    fresh = classify(renamed, profile)
    changed = (
        ~F.col("old_requisite").eqNullSafe(F.col("requisite"))
        | ~F.col("old_rogue").eqNullSafe(F.col("rogue"))
        | ~F.col("old_robot").eqNullSafe(F.col("robot"))
    )
    return fresh.filter(changed).select(
        "id",
        F.col("old_requisite").alias("requisite"), F.col("requisite").alias("new_requisite"),
        F.col("old_rogue").alias("rogue"), F.col("rogue").alias("new_rogue"),
        F.col("old_robot").alias("robot"), F.col("robot").alias("new_robot"),
    )


#: Columns that a row of today's request table must have.
REQUIRED = ("t", "method", "path", "status", "rogue")
#: Where the migration of a row can end.
CURRENT, UNNAMED, INCOMPLETE = "current", "unnamed", "incomplete"


def migrate_to_current_schema(legacy_log: DataFrame, hosts: DataFrame, geo: DataFrame, dest: str) -> dict[str, int]:
    """Brings the oldest rows through all schema changes in one pass and writes them to ``dest``.

    Host names, the asset flag, whole numbers and locations are added as the single migrations add
    them. Rows without a host name (``unnamed``) or without a required value (``incomplete``) are
    kept apart with their original values. Returns counts taken while the rows were written: all
    rows, those of each outcome, the forms of the text times (``time_...``) and the asset flags
    (``requisite_...``).
    """
    original = F.struct(*legacy_log.columns).alias("original")
    names = hosts.select("ipnr", "fqn", F.lit(True).alias("_named"))
    rows = backfill_requisite(legacy_log.select("*", original).join(names, "ipnr", "left"))
    rows = relocate(migrate_conform_types(rows), geo)
    missing = F.lit(False)
    for column in REQUIRED:
        missing = missing | F.col(column).isNull()
    outcome = F.when(F.col("_named").isNull(), UNNAMED).when(missing, INCOMPLETE).otherwise(CURRENT)
    judged = rows.withColumns({"gip_country": F.col("new_country"), "gip_city": F.col("new_city"), "outcome": outcome})
    kind = time_kind(F.col("original.t"))
    seen = Observation()
    counted = judged.observe(
        seen,
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in (CURRENT, UNNAMED, INCOMPLETE)],
        *[F.count_if(kind == k).alias(f"time_{k}") for k in TIME_KINDS],
        *[F.count_if(F.col("requisite") == flag).alias(f"requisite_{flag}") for flag in (0, 1)],
    )
    kept = F.when(F.col("outcome") != CURRENT, F.col("original")).alias("original")
    columns = [c for c in REQUEST_COLUMNS if c != "load_id"]
    counted.select(*columns, kept, "outcome").write.mode("errorifexists").partitionBy("outcome").parquet(dest)
    return seen.get


def read_migrated(spark: SparkSession, dest: str, outcome: str = CURRENT) -> DataFrame:
    """The migrated rows in ``dest`` or, for another outcome, the original rows kept apart."""
    fields = [f for f in REQUEST_LOG.fields if f.name != "load_id"]
    schema = StructType([*fields, StructField("original", LEGACY_LOG), StructField("outcome", StringType())])
    rows = spark.read.schema(schema).parquet(dest).filter(F.col("outcome") == outcome)
    return rows.select(*[f.name for f in fields]) if outcome == CURRENT else rows.select("original.*")
