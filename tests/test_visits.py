"""Visits, next pages, peaks, host-name periods and networks against plain loops over made-up rows."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from logspark.plans import clients, visits
from logspark.profile import SiteProfile

LOG = (
    "id bigint, t bigint, ipnr string, path string, referrer string, fqn string, rogue int, requisite int, "
    "robot string, agent string"
)


@pytest.fixture(scope="module")
def rows():
    """Requests with gaps around 1,800 seconds, many in one second, across hours and days."""
    rnd, found = random.Random(11), []
    for client in range(12):
        t = 1_710_000_000 + rnd.randrange(90_000)
        for _ in range(250 if client else 1500):  # client 0 sends a third of all
            t += rnd.choice([0, 0, 1, 30, 600, 1799, 1800, 1801, 4000, 90_000] if client else [0, 1, 2, 1800, 1801])
            found.append((
                t, f"10.{client % 3}.{client % 2}.{client}", rnd.choice(["/", "/a", "/A", "/b?x=1", "/ü"]), rnd.choice([None, "-", "https://r.example/"]),
                rnd.choice(["x.example.", "X.example.", "NXDOMAIN"]) if rnd.random() < 0.1 else "x.example.",
                int(rnd.random() < 0.3), 0, "", "Browser",
            ))
    rnd.shuffle(found)
    return [(i, *r) for i, r in enumerate(found)]


@pytest.fixture(scope="module")
def log(spark, rows):
    return spark.createDataFrame(rows, LOG).repartition(5)


def by_client(rows):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[1], r[0])):
        found[r[2]].append(r)
    return found


def visits_of(rows, gap):
    for client, requests in by_client(rows).items():
        visit = []
        for r in requests:
            if visit and r[1] - visit[-1][1] > gap:
                yield client, visit
                visit = []
            visit.append(r)
        yield client, visit


def test_visits_equal_a_plain_loop(rows, log):
    want = [
        (c, v[0][1], v[-1][1], len(v), len({r[3] for r in v}), v[0][3], v[-1][3], v[0][4]) for c, v in visits_of(rows, 1800)
    ]
    found = [tuple(r) for r in visits.visit_sessions(log).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert sum(r[3] for r in found) == len(rows)


def test_a_break_of_exactly_the_gap_goes_on(spark):
    times = [0, 1800, 3601, 3601 + 86_400 * 3]
    log = spark.createDataFrame([(i, t, "a", "/", None, "", 0, 0, "", "") for i, t in enumerate(times)], LOG)
    assert sorted((r.t_start, r.t_end, r.hits) for r in visits.visit_sessions(log).collect()) == [
        (0, 1800, 2), (3601, 3601, 1), (262801, 262801, 1)
    ]
    assert visits.visit_sessions(log.limit(0)).count() == 0


def test_next_pages_equal_a_plain_loop(rows, log):
    steps = Counter((a[3], b[3]) for _, v in visits_of(rows, 1800) for a, b in zip(v, v[1:]) if a[3] != b[3])
    want = []
    for page in {a for a, _ in steps}:
        ranked = sorted((-n, b) for (a, b), n in steps.items() if a == page)
        want += [(page, i, b, -n, -n / -sum(x for x, _ in ranked)) for i, (n, b) in enumerate(ranked[:3], 1)]
    assert sorted(map(tuple, visits.next_pages(log, places=3).collect())) == sorted(want)


@pytest.mark.parametrize("span", [1, 3600, 200_000])
def test_peaks_equal_a_plain_loop(rows, log, span):
    want = []
    for client, requests in by_client(rows).items():
        times = [r[1] for r in requests]
        counts = [(sum(s <= t < s + span for t in times), -s) for s in set(times)]
        want.append((client, len(times), max(counts)[0], -max(counts)[1]))
    assert sorted(map(tuple, clients.client_peak_rates(log, span).collect())) == sorted(want)


def test_host_name_periods_equal_a_plain_loop(rows, log):
    want = []
    for client, requests in by_client(rows).items():
        periods = []
        for r in requests:
            if not periods or periods[-1][0][5] != r[5]:
                periods.append([])
            periods[-1].append(r)
        want += [(client, i, p[0][5], p[0][1], p[-1][1], len(p)) for i, p in enumerate(periods, 1)]
    assert sorted(map(tuple, clients.host_name_periods(log).collect())) == sorted(want)


def test_rogue_networks_equal_a_plain_loop(spark, rows, log):
    extra = [(10_000 + i, 5, f"192.168.{i % 2}.{i}" if i < 100 else f"172.16.5.{i}", "/", None, "", 1, 0, "", "") for i in range(200)]
    extra += [(20_000, 5, "not an address", "/", None, "", 1, 0, "", ""), (20_001, 5, "192.168.0.300", "/", None, "", 1, 0, "", "")]
    log = log.unionByName(spark.createDataFrame(extra, LOG))
    number = lambda ip: sum(int(p) << s for p, s in zip(ip.split("."), (24, 16, 8, 0)))
    every = [(number(r[2]), r) for r in rows + extra[:-2]]
    rogue = [x for x in every if x[1][6] == 1]
    rest, want = list(rogue), []
    for bits in (32, 24, 16, 8):
        shift = 32 - bits
        counts = Counter(n >> shift for n, _ in rest)
        reported = {b: c for b, c in counts.items() if c >= len(rogue) / 20}
        rest = [x for x in rest if x[0] >> shift not in reported]
        for block, cnt in reported.items():
            inside = [r for n, r in rogue if n >> shift == block]
            text = ".".join(str(block << shift >> s & 255) for s in (24, 16, 8, 0)) + f"/{bits}"
            human = sum(n >> shift == block and r[6] == 0 for n, r in every)
            want.append((text, cnt, len(inside), len({r[2] for r in inside}), human))
    assert sorted(map(tuple, clients.rogue_networks(log, SiteProfile(), 20).collect())) == sorted(want)
    assert {w[0] for w in want} >= {"192.168.0.0/16", "172.16.5.0/24"}
    assert clients.rogue_networks(log.filter(F.col("rogue") == 0), SiteProfile()).count() == 0


def test_visitors_of_any_range_of_days(spark, scratch):
    rnd, day = random.Random(12), 86_400
    seen = [(rnd.choice([*range(5, 20), 24, 60]), f"10.0.{rnd.randrange(30)}.{rnd.randrange(250)}") for _ in range(20_000)]
    log = spark.createDataFrame([(i, d * day + i, c) for i, (d, c) in enumerate(seen)], "id bigint, t bigint, ipnr string")
    visits.write_daily_visitors(log.unionByName(log), f"{scratch}/days")
    found = visits.unique_visitors(spark.read.parquet(f"{scratch}/days")).collect()
    assert sorted(r.dt for r in found) == sorted(str(date(1970, 1, 1) + timedelta(d)) for d in {d for d, _ in seen})
    for r in found:
        last = (date.fromisoformat(r.dt) - date(1970, 1, 1)).days
        for n in (1, 7, 30):
            exact = len({c for d, c in seen if last - n < d <= last})
            assert abs(r[f"visitors_{n}"] - exact) <= 0.05 * exact
