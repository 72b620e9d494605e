"""tradebook: finance reporting for a marine-fuel trading desk, written as Spark DataFrame jobs.

The package turns the raw trading tables (deals, fuel lines, sellers, prices, bookings, deliveries
and the documents billed on both sides) into aging reports, purchase and sales ledgers and
profitability reports. Every job is a lazy DataFrame plan: filters and projections reach the
Parquet scan, joins and aggregations shuffle on their natural keys, and no row passes through the
Spark driver.

Layout:

* ``sources``   -- table reading under declared schemas, current-version merges, snapshots.
* ``functions`` -- column rules: rounding, currency and unit conversion, code decoding.
* ``operators`` -- reusable DataFrame operators: allocation, aging, documents, lines, roll-ups.
* ``plans``     -- the reports composed from the operators.
* ``streaming`` -- the streaming upsert of document rows.
* ``jobs``      -- one callable of ``(spark, root)`` per runnable job.
"""

from tradebook.config import ReportConfig

__all__ = ["ReportConfig"]
__version__ = "0.1.0"
