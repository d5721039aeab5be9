"""Reading rotated log files (plain and gzip) back with their line numbers."""

import gzip
import os

from pyspark.sql import functions as F

from logspark.sources.textfiles import read_log_files


def test_line_numbers_across_blocks_and_gzip(spark, scratch):
    # invented lines; the plain file is large enough to be split into several blocks
    plain = [f"line {i} " + "x" * (i % 50) for i in range(20000)]
    zipped = [f"gz {i}" for i in range(3000)]
    os.makedirs(f"{scratch}/logs/sub")
    with open(f"{scratch}/logs/access.log", "w") as f:
        f.write("\n".join(plain) + "\n")
    with gzip.open(f"{scratch}/logs/sub/access.log.2.gz", "wt") as f:
        f.write("\n".join(zipped) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_log_files(spark, f"{scratch}/logs")
        rows = df.select(F.regexp_extract("file", r"[^/]+$", 0).alias("name"), "line_no", "value").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {(r.name, r.line_no): r.value for r in rows}
    want = {("access.log", i + 1): v for i, v in enumerate(plain)}
    want.update({("access.log.2.gz", i + 1): v for i, v in enumerate(zipped)})
    assert got == want
