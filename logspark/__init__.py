"""Web-server access-log analytics on Apache Spark.

The package turns combined-format access logs into an enriched request table and
answers traffic reports over it, all as DataFrame-in, DataFrame-out functions:

* ``logspark.sources``   - reading log text files and the stored tables, writing results
* ``logspark.functions`` - column expressions (time text, numeric addresses, host names)
* ``logspark.operators`` - parsing, classification, lookups, filters, incremental load steps
* ``logspark.plans``     - reports, listings, load jobs and schema migrations
* ``logspark.streaming`` - the same work over log files that keep arriving
"""

__version__ = "0.1.0"
