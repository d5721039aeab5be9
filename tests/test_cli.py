"""The command-line runner writes a job's result."""

import os

from logspark.__main__ import main
from logspark.load import main as load
from logspark.plans.loading import RequestStore


def test_cli_writes_result(spark, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    main(["hits_per_robot", folder, "--set", "days=30", "--out", scratch + "/robots"])
    got = spark.read.parquet(scratch + "/robots")
    assert got.columns == ["robot", "cnt"] and got.count() > 0


def test_log_files_load_from_the_command_line(spark, scratch, capsys):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    os.makedirs(f"{scratch}/logs")
    address = spark.read.parquet(f"{folder}/request_log.parquet").filter("gip_country IS NOT NULL").first()["ipnr"]
    with open(f"{scratch}/logs/access.log", "w") as f:
        f.write(f'{address} - - [01/Apr/2024:10:00:00 +0200] "GET /a HTTP/1.1" 200 5 "-" "UA"\nbroken\n')
    load([f"{scratch}/store", folder, f"{scratch}/logs", "--form", "raw"])
    assert "load 1: lines 2, parsed 1" in capsys.readouterr().out
    store = RequestStore(spark, f"{scratch}/store")
    assert [r.path for r in store.read_log().collect()] == ["/a"]
    assert [r.value for r in store.read_rejected().collect()] == ["broken"]
