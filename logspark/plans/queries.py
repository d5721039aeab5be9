"""Named jobs over a folder of stored tables, each a function of ``(spark, folder)``.

The folder holds one Parquet table per name (``request_log.parquet``, ``site_rules.parquet``
and so on, see :mod:`logspark.sources.tables`). Every job returns a DataFrame; parameters
have defaults that describe the bundled example data (its reporting clock is
2024-04-24 01:00:00 UTC) and can be overridden by keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspark.functions.hosts import host_domain, short_host
from logspark.functions.times import utc_datetime_text
from logspark.operators import classify as cls
from logspark.operators import filters as flt
from logspark.operators import incremental as inc
from logspark.operators import parsing as prs
from logspark.operators.lookups import locate, unresolved_addresses as _unresolved, with_hostname, with_location
from logspark.plans import clients, listings, migrations, reports, robots, upkeep, visits
from logspark.plans import loading
from logspark.plans.archiving import archive_lines
from logspark.plans.loading import RequestStore, load_state, load_stats as _load_stats, prepare_load, run_load
from logspark.session import materialize, new_folder, spread
from logspark.sources.sinks import read_monthly_archive
from logspark.sources.tables import Tables

REPORT_NOW = 1713920400  # 2024-04-24 01:00:00 UTC
REPORT_DAYS = 90
RAW_NOW = 1714521600  # 2024-05-01 00:00:00 UTC, end of the raw batch
RAW_DAYS = 7


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def _lines(t: Tables, name: str) -> DataFrame:
    """A table of log lines, spread over the cores for parsing."""
    return spread(getattr(t, name))


# ---- parsing -------------------------------------------------------------------------

def parse_combined_lines(spark, folder) -> DataFrame:
    """Raw combined-format lines split into typed request fields; bad lines left out."""
    return prs.parse_combined(_lines(_t(spark, folder), "access_lines"))


def rejected_combined_lines(spark, folder) -> DataFrame:
    """Raw lines the combined grammar rejects, with file, line number and text."""
    return prs.rejected_combined(_lines(_t(spark, folder), "access_lines"))


def parse_normalized_lines(spark, folder) -> DataFrame:
    """Normalised archive lines split into typed request fields."""
    return prs.parse_normalized(_lines(_t(spark, folder), "archive_lines"))


def upgrade_legacy_lines(spark, folder) -> DataFrame:
    """Oldest-format archive lines rewritten into the normalised format."""
    return prs.upgrade_legacy(_t(spark, folder).legacy_lines).select("file", "line_no", "value")


def parse_legacy_lines(spark, folder) -> DataFrame:
    """Oldest-format archive lines upgraded, then parsed."""
    return prs.parse_legacy(_lines(_t(spark, folder), "legacy_lines"))


def normalize_raw_logs(spark, folder) -> DataFrame:
    """Accepted raw lines rewritten in the normalised form, with their month."""
    return prs.normalize_combined(_lines(_t(spark, folder), "access_lines"))


def unknown_methods(spark, folder) -> DataFrame:
    """Parsed raw lines whose method the stored table cannot encode, per method."""
    return reports.unknown_methods(prs.parse_combined(_lines(_t(spark, folder), "access_lines")))


def raw_get_counts(spark, folder) -> DataFrame:
    """GET paths counted straight from the archive text."""
    return reports.raw_get_counts(_lines(_t(spark, folder), "archive_lines"))


# ---- classification ------------------------------------------------------------------

def flag_requisite(spark, folder) -> DataFrame:
    """Each stored request flagged as a static asset by the loader's current rule (``id, requisite``)."""
    t = _t(spark, folder)
    return cls.flag_requisite(t.request_log, t.profile()).select("id", "requisite")


def flag_probe_paths(spark, folder) -> DataFrame:
    """Each stored request flagged when its path looks like a vulnerability scan (``id, probe``)."""
    return cls.flag_probe_paths(_t(spark, folder).request_log).select("id", "probe")


def flag_spam_referrers(spark, folder) -> DataFrame:
    """Each stored request flagged when its referrer alone marks referrer spam (``id, spam``)."""
    t = _t(spark, folder)
    return cls.flag_spam_referrers(t.request_log, t.profile()).select("id", "spam")


def flag_spam_pairs(spark, folder) -> DataFrame:
    """Each stored request flagged when path and referrer together mark spam (``id, spam_pair``)."""
    t = _t(spark, folder)
    return cls.flag_spam_pairs(t.request_log, t.profile()).select("id", "spam_pair")


def flag_blocked_addresses(spark, folder) -> DataFrame:
    """Each stored request flagged when its address is on the block list (``id, blocked``)."""
    t = _t(spark, folder)
    return cls.flag_blocked_addresses(t.request_log, t.profile()).select("id", "blocked")


def flag_rogue(spark, folder) -> DataFrame:
    """Each stored request flagged as rogue: probe, referrer spam or blocked address (``id, rogue``)."""
    t = _t(spark, folder)
    return cls.flag_rogue(t.request_log, t.profile()).select("id", "rogue")


def detect_robot(spark, folder) -> DataFrame:
    """The robot behind each stored request: host name, then referrer, then agent (``id, robot``)."""
    t = _t(spark, folder)
    return cls.detect_robot(t.request_log, t.profile()).select("id", "robot")


def reclassify_log(spark, folder) -> DataFrame:
    """Stored requests whose asset, rogue or robot flag differs from today's rules."""
    t = _t(spark, folder)
    return migrations.reclassify_changes(t.request_log, t.profile())


def human_traffic(spark, folder, keep_own_agent: bool = False) -> DataFrame:
    """Ids of stored requests that count as human page views (no time window)."""
    t = _t(spark, folder)
    return flt.human_traffic(t.request_log, t.profile(), keep_own_agent).select("id")


def human_traffic_with_own_agent(spark, folder) -> DataFrame:
    """Human page views counting the site's own agent too, as when checking what the own
    monitoring requests would add to the reports."""
    return human_traffic(spark, folder, keep_own_agent=True)


def exclude_rogue_traffic(spark, folder) -> DataFrame:
    """Ids of stored requests that are neither rogue nor from a robot; assets stay."""
    return flt.exclude_rogue(_t(spark, folder).request_log).select("id")


def external_referrers(spark, folder) -> DataFrame:
    """Stored requests that came from an external referrer, with that referrer."""
    t = _t(spark, folder)
    return flt.external_referrers(t.request_log, t.profile()).select("id", "referrer")


# ---- host names and locations --------------------------------------------------------

def host_name_forms(spark, folder) -> DataFrame:
    """The short host and registered-domain forms of every resolved host name."""
    h = _t(spark, folder).host_names
    return h.select(
        "ipnr", "fqn", short_host(F.col("fqn"), F.col("ipnr")).alias("short_host"),
        host_domain(F.col("fqn")).alias("host_domain"),
    )


def attach_hostnames(spark, folder) -> DataFrame:
    """Each incoming archive line with the reverse-DNS name of its address ('NXDOMAIN' if unknown)."""
    t = _t(spark, folder)
    parsed = prs.parse_normalized(_lines(t, "archive_lines")).select("file", "line_no", "ipnr")
    return with_hostname(parsed, t.host_names).select("file", "line_no", "ipnr", "fqn")


def unresolved_addresses(spark, folder) -> DataFrame:
    """Addresses of the raw batch that the host-name table does not know yet, with line counts."""
    t = _t(spark, folder)
    return _unresolved(prs.parse_combined(_lines(t, "access_lines")), t.host_names)


def locate_requests(spark, folder) -> DataFrame:
    """Each incoming archive line with the country and city of its address range; unlocated lines dropped."""
    t = _t(spark, folder)
    parsed = prs.parse_normalized(_lines(t, "archive_lines")).select("file", "line_no", "ipnr")
    return locate(parsed, t.geo_ranges, "inner").select(
        "file", "line_no", "ipnr", "country_code", "country_code3", "city"
    )


def geo_misses(spark, folder) -> DataFrame:
    """Stored requests per address that no current range locates."""
    t = _t(spark, folder)
    per_address = t.request_log.groupBy("ipnr").agg(F.count(F.lit(1)).alias("cnt"))
    located = with_location(per_address, t.geo_ranges, "left")
    return located.filter(F.col("_g_country").isNull()).select("ipnr", "cnt")


def geo_changes(spark, folder) -> DataFrame:
    """Stored requests whose recorded location differs from a fresh range lookup."""
    t = _t(spark, folder)
    return migrations.geo_changes(t.request_log, t.geo_ranges)


def host_name_changes(spark, folder) -> DataFrame:
    """Addresses whose stored host name differs from the host-name table, with row counts."""
    t = _t(spark, folder)
    return reports.host_name_changes(t.request_log, t.host_names)


def backfill_geo(spark, folder) -> DataFrame:
    """Country and city of every stored request recomputed from the current ranges (misses kept)."""
    t = _t(spark, folder)
    return migrations.backfill_geo(t.request_log, t.geo_ranges).select("id", "gip_country", "gip_city")


# ---- migrations ----------------------------------------------------------------------

def migrate_add_fqn(spark, folder) -> DataFrame:
    """The oldest stored rows with their address's host name; rows without one are lost."""
    t = _t(spark, folder)
    return migrations.migrate_add_fqn(t.legacy_log, t.host_names)


def reconcile_counts(spark, folder) -> DataFrame:
    """Row counts of the oldest stored rows before and after adding host names."""
    t = _t(spark, folder)
    return migrations.reconcile_counts(t.legacy_log, migrations.migrate_add_fqn(t.legacy_log, t.host_names))


def migrate_add_requisite(spark, folder) -> DataFrame:
    """The oldest stored rows with the static-asset flag of the backfill rule."""
    return migrations.migrate_add_requisite(_t(spark, folder).legacy_log)


def requisite_counts(spark, folder) -> DataFrame:
    """The oldest stored rows per static-asset flag value after the backfill rule."""
    return reports.requisite_counts(_t(spark, folder).legacy_log)


def migrate_conform_types(spark, folder) -> DataFrame:
    """The oldest stored rows with text time and size turned into integers, every row kept."""
    return migrations.migrate_conform_types(_t(spark, folder).legacy_log)


def type_profile(spark, folder) -> DataFrame:
    """The oldest stored rows counted by the form of their text time value."""
    return reports.type_profile(_t(spark, folder).legacy_log)


def migrate_add_geo_columns(spark, folder) -> DataFrame:
    """Every stored row with placeholder location columns, before the location backfill."""
    return migrations.migrate_add_geo_columns(_t(spark, folder).request_log)


def migrate_to_current_schema(spark, folder, dest: str | None = None) -> DataFrame:
    """The oldest stored rows brought through all schema changes at once and read back; rows that
    can't enter today's table stay behind in ``dest``."""
    t = _t(spark, folder)
    dest = dest or new_folder(spark, "migrated-log")
    migrations.migrate_to_current_schema(t.legacy_log, t.host_names, t.geo_ranges, dest)
    return migrations.read_migrated(spark, dest)


def monthly_archive(spark, folder, archive: str | None = None, quarantine: str | None = None) -> DataFrame:
    """All raw log files archived by month, and every month read back: ``month, value``."""
    archive = archive or new_folder(spark, "monthly-archive")
    quarantine = quarantine or new_folder(spark, "rejected-lines")
    archive_lines(_lines(_t(spark, folder), "access_lines"), archive, quarantine)
    return read_monthly_archive(spark, archive)


def refresh_store(spark, folder, dest: str | None = None) -> DataFrame:
    """Every stored request with today's host name, location and flags, and how many of them changed."""
    t = _t(spark, folder)
    dest = dest or new_folder(spark, "refreshed-log")
    upkeep.refresh_store(t.request_log, t.host_names, t.geo_ranges, t.profile(), dest)
    return spark.read.parquet(dest)


def audit_store(spark, folder, missing: str | None = None) -> DataFrame:
    """Stored requests against all kept log files, day by day; what the store lacks is listed in ``missing``."""
    t = _t(spark, folder)
    parsed = [
        prs.parse_legacy(_lines(t, "legacy_lines")), prs.parse_normalized(_lines(t, "archive_lines")),
        prs.parse_combined(_lines(t, "access_lines")),
    ]
    compared = materialize(upkeep.compared_requests(parsed, t.request_log, t.geo_ranges))
    migrations.write_new(upkeep.missing_requests(compared), missing or new_folder(spark, "missing-requests"))
    return upkeep.audit_per_day(compared)


# ---- incremental load ----------------------------------------------------------------

def high_water_mark(spark, folder) -> DataFrame:
    """The newest stored request time, which splits new rows from possibly late ones."""
    return inc.high_water_mark(_t(spark, folder).request_log)


def last_load_cutoff(spark, folder) -> DataFrame:
    """The newest pre-load mark of any load: the lower bound of the default report window."""
    return listings.last_load_cutoff(_t(spark, folder).load_history)


def _archive_batch(t: Tables):
    """Stored table, its mark, the parsed archive (computed once) and the days of its old side."""
    log = t.request_log
    mark = inc.mark_value(log)
    parsed = materialize(prs.parse_normalized(_lines(t, "archive_lines")))
    days = inc.old_side_days(inc.encoded(parsed), mark) if mark is not None else None
    return log, mark, parsed, days


def new_rows(spark, folder) -> DataFrame:
    """Incoming archive lines an incremental load must store (stored rows and late repeats skipped)."""
    t = _t(spark, folder)
    log, mark, parsed, days = _archive_batch(t)
    enc = inc.encoded(parsed).select("file", "line_no", "t", "ipnr", "path", "method")
    return inc.new_rows(enc, log, mark, days)


def recovered_late_rows(spark, folder) -> DataFrame:
    """Late incoming archive lines (at or below the mark, not stored, locatable) a load will add."""
    t = _t(spark, folder)
    log, mark, parsed, days = _archive_batch(t)
    enc = inc.encoded(parsed).select("file", "line_no", "t", "ipnr", "path", "method")
    if mark is None:
        return enc.limit(0).select("file", "line_no", "t", "path", "ipnr")
    kept = inc.new_rows(enc, log, mark, days)
    late = kept.filter(F.col("t") <= F.lit(mark))
    return with_location(late, t.geo_ranges, "inner").select("file", "line_no", "t", "path", "ipnr")


def load_stats(spark, folder) -> DataFrame:
    """What an incremental load of the archive would do, counted: skips by cause, late rows, misses."""
    t = _t(spark, folder)
    log, mark, parsed, days = _archive_batch(t)
    return _load_stats(t.archive_lines, parsed, log, t.host_names, t.geo_ranges, mark, days)


def _load_batch(spark, folder, parsed) -> DataFrame:
    t = _t(spark, folder)
    log = t.request_log
    mark, max_id, load_id = load_state(log, t.load_history)
    return prepare_load(parsed, log, t.host_names, t.geo_ranges, t.profile(), mark=mark, max_id=max_id, load_id=load_id)


def load_archive_batch(spark, folder) -> DataFrame:
    """Rows an incremental load of the normalised archive stores (all or nothing)."""
    return _load_batch(spark, folder, prs.parse_normalized_strict(_lines(_t(spark, folder), "archive_lines")))


def load_raw_batch(spark, folder) -> DataFrame:
    """Rows an incremental load of raw combined lines stores; rejected lines are skipped."""
    return _load_batch(spark, folder, prs.parse_combined(_lines(_t(spark, folder), "access_lines")))


def rebuild_store(spark, folder, root: str | None = None) -> DataFrame:
    """The stored request table rebuilt from all kept log files, oldest first, as after losing it."""
    t = _t(spark, folder)
    store = RequestStore(spark, root or new_folder(spark, "rebuilt-store"))
    kept = [("legacy", "legacy_lines"), ("archive", "archive_lines"), ("raw", "access_lines")]
    logs = [(form, _lines(t, name)) for form, name in kept]
    loading.rebuild_store(store, logs, t.host_names, t.geo_ranges, t.profile())
    return store.read_log(with_day=False)


# ---- reports -------------------------------------------------------------------------

def _last_load(t: Tables) -> int | None:
    return listings.cutoff_value(t.load_history)


def _report(fn, spark, folder, now, days):
    t = _t(spark, folder)
    return fn(t.request_log, t.profile(), flt.window_start(now, days))


def hits_per_day(spark, folder, now: int = REPORT_NOW, days: float = REPORT_DAYS) -> DataFrame:
    """Human page views per UTC day over the last ``days`` days before ``now``."""
    return _report(reports.hits_per_day, spark, folder, now, days)


def hits_per_path(spark, folder, now: int = REPORT_NOW, days: float = REPORT_DAYS) -> DataFrame:
    """Human requests per exact path over the window: which pages people read."""
    return _report(reports.hits_per_path, spark, folder, now, days)


def hits_per_path_since_last_load(spark, folder) -> DataFrame:
    """Human requests per exact path after the last load's mark: what is new since then."""
    t = _t(spark, folder)
    return reports.hits_per_path(t.request_log, t.profile(), _last_load(t))


def hits_per_client(spark, folder, now: int = REPORT_NOW, days: float = REPORT_DAYS) -> DataFrame:
    """Human requests per client address and location, with its lexically first and last path."""
    return _report(reports.hits_per_client, spark, folder, now, days)


def hits_per_referrer(spark, folder, now: int = REPORT_NOW, days: float = REPORT_DAYS) -> DataFrame:
    """Human requests per external referrer URL, with the first and last path reached from it."""
    return _report(reports.hits_per_referrer, spark, folder, now, days)


def clipped_referrer_report(spark, folder, now: int = REPORT_NOW, days: float = REPORT_DAYS) -> DataFrame:
    """The referrer report with long values cut after grouping, for printing."""
    return _report(reports.clipped_referrer_report, spark, folder, now, days)


def hits_per_country(spark, folder, now: int = REPORT_NOW, days: float = REPORT_DAYS) -> DataFrame:
    """Human requests per stored country code over the window."""
    return _report(reports.hits_per_country, spark, folder, now, days)


def failed_requests(spark, folder, now: int = REPORT_NOW, days: float = REPORT_DAYS) -> DataFrame:
    """Human requests that did not get 200 or 304, per status, path and referrer."""
    return _report(reports.failed_requests, spark, folder, now, days)


def hits_per_robot(spark, folder, now: int = REPORT_NOW, days: float = REPORT_DAYS) -> DataFrame:
    """Requests per robot name over the window, asset and rogue requests included."""
    return reports.hits_per_robot(_t(spark, folder).request_log, flt.window_start(now, days))


def newest_record(spark, folder) -> DataFrame:
    """The newest stored request time, as seconds and as UTC date-time text."""
    return reports.newest_record(_t(spark, folder).request_log)


def rogue_clients(spark, folder) -> DataFrame:
    """Client addresses ranked by stored rogue requests, to maintain the block list."""
    return reports.rogue_clients(_t(spark, folder).request_log)


def rogue_networks(spark, folder) -> DataFrame:
    """Address blocks that send much rogue traffic, with the page views that blocking them would cost."""
    t = _t(spark, folder)
    return clients.rogue_networks(t.request_log, t.profile())


def undeclared_robots(spark, folder) -> DataFrame:
    """Clients counted as human, scored by how much they behave like the known robots."""
    return robots.undeclared_robots(materialize(robots.client_behaviour(_t(spark, folder).request_log)))


def client_peak_rates(spark, folder, span: int = clients.PEAK_SPAN) -> DataFrame:
    """The busiest ``span`` seconds of every client, to find those that need a rate limit."""
    return clients.client_peak_rates(_t(spark, folder).request_log, span)


def host_name_periods(spark, folder) -> DataFrame:
    """The stretches of time in which each address kept one recorded host name."""
    return clients.host_name_periods(_t(spark, folder).request_log)


def duplicate_requests_above_mark(spark, folder) -> DataFrame:
    """Stored requests stored more than once with the same time, address, path and method."""
    return reports.duplicate_requests(_t(spark, folder).request_log)


def reports_since_last_load(spark, folder) -> DataFrame:
    """Every count report after the last load's mark, sorted by report and count: what is new."""
    t = _t(spark, folder)
    report = reports.all_reports(t.request_log, t.profile(), _last_load(t))
    return report.orderBy("report", "cnt", *reports.REPORT_KEYS)


def load_history_report(spark, folder) -> DataFrame:
    """Every recorded load with its times as UTC text and as raw seconds."""
    h = _t(spark, folder).load_history
    return h.select(
        "load_id",
        utc_datetime_text(F.col("t_load_start")).alias("t_load_start_text"),
        utc_datetime_text(F.col("t_load_end")).alias("t_load_end_text"),
        utc_datetime_text(F.col("max_t_at_load_start")).alias("max_t_at_load_start_text"),
        "t_load_start", "t_load_end", "max_t_at_load_start",
    )


def pages_read_from_raw(spark, folder, now: int = RAW_NOW, days: float = RAW_DAYS) -> DataFrame:
    """Which pages people read in the last days, straight from raw lines: parse, look up
    host names, classify, locate, filter and count, with no stored table involved."""
    t = _t(spark, folder)
    profile = t.profile()
    rows = inc.encoded(prs.parse_combined(_lines(t, "access_lines")))
    rows = flt.in_last_days(rows, now, days)
    rows = cls.classify(with_hostname(rows, t.host_names), profile)
    rows = rows.filter(flt.human_condition(profile))
    located = with_location(rows.select("ipnr", "path"), t.geo_ranges, "inner")
    return located.groupBy("path").agg(F.count(F.lit(1)).alias("cnt"))


# ---- visits --------------------------------------------------------------------------

def visit_sessions(spark, folder, gap: int = visits.VISIT_GAP) -> DataFrame:
    """Each client's page views grouped into visits: when, from where, first and last page."""
    t = _t(spark, folder)
    return visits.visit_sessions(flt.human_traffic(t.request_log, t.profile()), gap)


def unique_visitors(spark, folder, summaries: str | None = None) -> DataFrame:
    """Different visitors of each day and of the 7 and 30 days up to it, from one small summary a day."""
    t = _t(spark, folder)
    summaries = summaries or new_folder(spark, "daily-visitors")
    visits.write_daily_visitors(flt.human_traffic(t.request_log, t.profile()), summaries)
    return visits.unique_visitors(spark.read.parquet(summaries))


def next_pages(spark, folder, gap: int = visits.VISIT_GAP) -> DataFrame:
    """For each page, the five pages most often opened right after it within a visit."""
    t = _t(spark, folder)
    return visits.next_pages(flt.human_traffic(t.request_log, t.profile()), gap)


# ---- listings ------------------------------------------------------------------------

def visits_since_last_load(spark, folder) -> DataFrame:
    """Every human request stored after the last load's mark."""
    t = _t(spark, folder)
    return listings.visits_since(t.request_log, t.profile(), _last_load(t))


def visits_on_day(spark, folder, day: str = "2024-04-23") -> DataFrame:
    """Human requests of one UTC day that also fall after the last load's mark."""
    t = _t(spark, folder)
    return listings.visits_on_day(t.request_log, t.profile(), _last_load(t), day)


def visits_last_hours(spark, folder, now: int = REPORT_NOW, hours: float = 12) -> DataFrame:
    """Human requests of the last ``hours`` hours that also fall after the last load's mark."""
    t = _t(spark, folder)
    return listings.visits_last_hours(t.request_log, t.profile(), _last_load(t), now, hours)


def visits_last_days(spark, folder, now: int = REPORT_NOW, days: float = 3) -> DataFrame:
    """Human requests of the last ``days`` days, whatever the load history says."""
    t = _t(spark, folder)
    return listings.visits_since(t.request_log, t.profile(), flt.window_start(now, days))


def visits_by_host(spark, folder, text: str = "kabelnetz") -> DataFrame:
    """Recent human requests whose stored host name contains ``text`` (LIKE wildcards, ASCII case ignored)."""
    t = _t(spark, folder)
    return listings.visits_by_host(t.request_log, t.profile(), _last_load(t), text)


def path_history(spark, folder, path: str = "/wp-login.php", now: int = REPORT_NOW, days: float = REPORT_DAYS) -> DataFrame:
    """Every request for one exact path in the window, robots and rogue requests included."""
    return listings.path_history(_t(spark, folder).request_log, path, flt.window_start(now, days))


def client_history(spark, folder, ip: str = "198.51.100.23", exclude_rogue: bool = False) -> DataFrame:
    """Every request from one address since the last load, with the agent of its earliest request."""
    t = _t(spark, folder)
    return listings.client_history(t.request_log, _last_load(t), ip, exclude_rogue)


def client_history_clean(spark, folder, ip: str | None = None) -> DataFrame:
    """One client's requests since the last load without its rogue and robot requests.

    Without ``ip``, the client with the most clean requests among those that have others too.
    """
    t = _t(spark, folder)
    start = _last_load(t)
    ip = ip or listings.busiest_mixed_client(t.request_log, start)
    return listings.client_history(t.request_log, start, ip, exclude_rogue=True)


def load_store_history(spark, folder, root: str | None = None) -> DataFrame:
    """The load history of a store after loading the same archive twice.

    The second load adds no rows and records the newest time of the first as its mark.
    """
    t = _t(spark, folder)
    store = RequestStore(spark, root or new_folder(spark, "request-store"))
    store.import_table(t.request_log, t.load_history)
    for _ in range(2):
        run_load(store, _lines(t, "archive_lines"), t.host_names, t.geo_ranges, t.profile())
    stored = store.read_log().groupBy("load_id").agg(F.count("*").alias("rows_stored"))
    return store.read_history().join(stored, "load_id", "left").select(
        "load_id", "max_t_at_load_start", F.coalesce("rows_stored", F.lit(0).cast("bigint")).alias("rows_stored")
    )


def request_by_id(spark, folder, request_id: int = 1) -> DataFrame:
    """One stored request in full, with its time as UTC text; no filter or window."""
    return listings.request_by_id(_t(spark, folder).request_log, request_id)


def recent_country_visits(spark, folder, country3: str = "CHE", limit: int = listings.RECENT_LIMIT) -> DataFrame:
    """Among the newest clean requests, those located afresh in one country, minus ignored providers."""
    t = _t(spark, folder)
    return listings.recent_country_visits(t.request_log, t.geo_ranges, t.profile(), country3, limit)
