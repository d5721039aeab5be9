"""Robots that don't say so: clients counted as human that behave like the known robots.

Known robots give themselves away by host name, referrer or User-Agent. What they do is summed up
per client, and a logistic regression learns to tell it from what other clients do. Clients that
nobody named but that score high can then be left out of the reports, or looked at.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspark.operators.filters import NO_REFERRER

#: What is known of each client. Names, agents and referrers' texts are left out, as these are how
#: the known robots were found.
BEHAVIOUR = (
    "requests", "paths", "assets", "without_referrer", "failed", "only_heads", "robots_txt", "hours", "pace",
)
#: Score from which a client counts as a robot.
ROBOT_LIKE = 0.9
#: Share of all requests from which a client is too busy for one task.
BUSY = 0.01


def client_behaviour(log: DataFrame) -> DataFrame:
    """One row per client address with :data:`BEHAVIOUR`, ``hits`` and whether it is a known robot.

    Counts are on a log scale and all others shares of the client's requests. ``hours`` is the
    number of hours of the day in which it comes, ``pace`` its requests per hour in which it came.
    """

    def share(test) -> F.Column:
        return F.when(test, 1.0).otherwise(0.0)

    no_referrer = F.col("referrer").isNull() | F.col("referrer").isin(*NO_REFERRER)
    shares = {
        "assets": F.col("requisite") == 1,
        "without_referrer": no_referrer,
        "failed": F.col("status") >= 400,
        "only_heads": F.col("method") == "H",
        "robots_txt": F.col("path") == "/robots.txt",
    }
    requests = log.select(
        "ipnr", "path", F.floor(F.col("t") / 3600).alias("hour"), *[share(test).alias(name) for name, test in shares.items()],
        (F.coalesce(F.col("robot"), F.lit("")) != "").cast("double").alias("is_robot"),
    )
    counted = by_client(requests, busy_clients(log)).groupBy("ipnr").agg(
        F.count(F.lit(1)).alias("hits"),
        F.approx_count_distinct("path").alias("paths"),
        *[F.avg(name).alias(name) for name in shares],
        F.approx_count_distinct(F.pmod("hour", F.lit(24))).alias("hours"),
        F.approx_count_distinct("hour").alias("active"),
        F.max("is_robot").alias("is_robot"),
    )
    return counted.select(
        "ipnr", "hits", "is_robot", F.log1p("hits").alias("requests"), (F.col("paths") / F.col("hits")).alias("paths"),
        *shares, F.col("hours").cast("double").alias("hours"),
        F.log1p(F.col("hits") / F.greatest(F.col("active"), F.lit(1))).alias("pace"),
    )


def busy_clients(log: DataFrame) -> list[str]:
    """All clients that send more than :data:`BUSY` of the requests, and maybe some others; at most
    ``1 / BUSY``."""
    found = log.freqItems(["ipnr"], BUSY).first()[0]
    return [client for client in found if client is not None]


def by_client(requests: DataFrame, busy: list[str]) -> DataFrame:
    """Deals requests so that each task gets few clients, and busy ones hour by hour to many tasks.

    What is counted of a client takes more than a kilobyte. In the order of a log nearly every task
    would meet, and hold, most of the clients.
    """
    tasks = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return requests.repartition(tasks, "ipnr", F.when(F.col("ipnr").isin(busy), F.col("hour")))


def undeclared_robots(clients: DataFrame, learn_from: DataFrame | None = None) -> DataFrame:
    """Scores every client that is no known robot: ``ipnr, hits, score, robot_like``.

    ``clients`` and ``learn_from`` (by default the same) are rows of :func:`client_behaviour`. Known
    robots and others weigh the same in learning, however many there are. Without known robots, or
    without other clients, nothing can be learned, and every score is 0.
    """
    examples = clients if learn_from is None else learn_from
    counts = examples.agg(F.count(F.lit(1)).alias("all"), F.coalesce(F.sum("is_robot"), F.lit(0.0)).alias("robots")).first()
    others = clients.filter("is_robot = 0")
    if not 0 < counts["robots"] < counts["all"]:
        scored = others.withColumn("score", F.lit(0.0))
    else:
        robots, humans = counts["robots"], counts["all"] - counts["robots"]
        weight = F.when(F.col("is_robot") == 1, 0.5 / robots).otherwise(0.5 / humans) * counts["all"]
        features = VectorAssembler(inputCols=list(BEHAVIOUR), outputCol="features")
        regression = LogisticRegression(labelCol="is_robot", weightCol="weight", regParam=0.01, maxIter=50)
        model = regression.fit(features.transform(examples.withColumn("weight", weight)))
        # a plain expression: the fitted model holds on to the session, which can't always be sent to tasks
        log_odds = sum((F.col(c) * float(w) for c, w in zip(BEHAVIOUR, model.coefficients)), F.lit(model.intercept))
        scored = others.withColumn("score", 1 / (1 + F.exp(-log_odds)))
    return scored.select("ipnr", "hits", "score", (F.col("score") >= ROBOT_LIKE).alias("robot_like"))
