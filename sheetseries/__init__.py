"""sheetseries: recurring emailed spreadsheet reports as one time-series table, on Spark.

The library matches a mailbox export against a registry of clients, regions and
senders, decodes the spreadsheet attachments in parallel, reshapes wide report
sheets into long readings and upserts them into a month-partitioned Parquet
table.  On that table it computes daily and monthly statistics, latest and
point-in-time snapshots and dashboard catalogs for every client at once.

Every operator is a plain ``DataFrame -> DataFrame`` function; reading and
writing live in ``sources`` and ``operators.store``; ``plans`` holds the
ready-made jobs that take a session and a folder of input tables.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
