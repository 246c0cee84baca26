"""parley: Spark jobs that turn chat-assistant transcript exports into a queryable message table.

The library ingests manifest-described CSV exports into typed append-only *silver* tables,
flattens each transcript's JSON document into one *gold* row per chat message, resolves
senders against the user directory, keeps gold current with loads that are safe to replay,
and answers report and analytics queries over the result.

Subpackages:

* ``functions`` - column expressions (document unwrap/parse, time shifts, sender labels, text).
* ``sources``   - readers and writers: silver tables, manifests, export CSV, control table, gold store.
* ``operators`` - DataFrame -> DataFrame transforms (explode, message fields, sender lookup, dedup).
* ``plans``     - named jobs over a folder of tables, and the gold full/incremental loads.
* ``streaming`` - Structured Streaming ingest of export files and stream-fed gold/counters.
* ``reports``   - report pages and analytics over gold.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
