"""Robots told by what they do. Requests are made up for the tests."""

import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from logspark.plans.robots import busy_clients, by_client, client_behaviour, undeclared_robots

LOG = "t bigint, ipnr string, path string, method string, status int, referrer string, requisite int, robot string"


def requests(client, rnd, like_robot, name):
    """A robot crawls one new page after another; people load assets and follow links."""
    for i in range(rnd.randrange(30, 60)):
        if like_robot:
            yield (i * rnd.randrange(900, 1100), client, f"/{rnd.randrange(10_000)}", "G", rnd.choice([200, 404]), "-", 0, name)
        else:
            asset = rnd.random() < 0.6
            yield (36_000 + i * 20, client, "/x.css" if asset else f"/{rnd.randrange(5)}", "G", 200, "https://a.example/", int(asset), name)


def test_clients_that_crawl_are_found(spark):
    rnd = random.Random(4)
    kinds = [("known", True, "Bot")] * 30 + [("human", False, "")] * 100 + [("hidden", True, "")] * 6
    rows = [r for i, (kind, like, name) in enumerate(kinds) for r in requests(f"{kind}-{i}", rnd, like, name)]
    clients = client_behaviour(spark.createDataFrame(rows, LOG))
    found = undeclared_robots(clients).collect()
    assert len(found) == 106 and not [r for r in found if r.ipnr.startswith("known")]
    assert {r.ipnr for r in found if r.robot_like} == {r.ipnr for r in found if r.ipnr.startswith("hidden")}
    nothing_known = undeclared_robots(clients.filter("is_robot = 0")).collect()
    assert {r.score for r in nothing_known} == {0.0} and len(nothing_known) == 106
    assert undeclared_robots(clients.limit(0)).count() == 0


def test_clients_are_scored_after_an_observation_in_the_same_session(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    rnd = random.Random(5)
    rows = [r for i in range(20) for r in requests(f"client-{i}", rnd, i < 10, "Bot" if i < 8 else "")]
    found = undeclared_robots(client_behaviour(spark.createDataFrame(rows, LOG))).collect()
    assert {r.ipnr for r in found if r.score > 0.5} == {"client-8", "client-9"} and len(found) == 12


def test_no_task_counts_most_clients(spark, capsys):
    """In the order of a log the 400 clients come in turn, and every other request is the busy one's."""
    log = spark.range(8000).selectExpr(
        "id * 60 AS t", "if(id % 2 = 0, 'busy', concat('c', id % 800)) AS ipnr", "'/' AS path", "'G' AS method", "200 AS status",
        "'-' AS referrer", "0 AS requisite", "'' AS robot",
    )
    client_behaviour(log).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert "busy" in busy_clients(log)
    dealt = by_client(log.selectExpr("ipnr", "t div 3600 AS hour"), ["busy"]).withColumn("task", F.spark_partition_id())
    tasks = {r.ipnr: r.tasks for r in dealt.groupBy("ipnr").agg(F.count_distinct("task").alias("tasks")).collect()}
    assert tasks.pop("busy") > 4 and set(tasks.values()) == {1} and len(tasks) == 400
    assert max(r.clients for r in dealt.groupBy("task").agg(F.count_distinct("ipnr").alias("clients")).collect()) < 100
