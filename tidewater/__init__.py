"""tidewater: warehouse and lakehouse ELT jobs expressed as Spark DataFrame plans.

The package is organised by role:

* ``functions``  - Column expressions (text, dates, numbers, JSON, privacy).
* ``sources``    - readers, writers and API response handling.
* ``operators``  - reusable DataFrame operators: cleaning, joins, keys,
  dimensional modelling, incremental changes, data quality.
* ``plans``      - the domain jobs (taxi lakehouse, order pipeline, retail
  star schema, customer history, user ELT, weather mart, countries).
* ``streaming``  - Structured Streaming versions of the ingest jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
