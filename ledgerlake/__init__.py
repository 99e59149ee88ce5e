"""ledgerlake: double-entry ledger marts and reports on Apache Spark.

Subpackages:

* ``functions``  column expressions (money, dates, account rules, codes);
* ``sources``    table specs, Parquet and CSV readers, conform, checks, upsert;
* ``operators``  rate, account-version and chart-of-accounts lookups;
* ``plans``      the marts, reports, data-quality checks and batch jobs;
* ``streaming``  incremental loads and continuously updated turnover.
"""

__version__ = "0.1.0"
