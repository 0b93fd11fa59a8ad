"""roomcast: revenue-management analytics for many hotels as Spark DataFrame jobs.

The package turns night-audit exports, budgets, rate-shopping scrapes, booking
snapshots, rate cards, calendars and guest reviews into clean daily tables,
forecasts and prices nights, and serves reports over the published forecasts.

Layout:
  functions/  column expressions (parsing, rounding, calendar parts)
  sources/    table readers and the versioned table store
  operators/  DataFrame -> DataFrame building blocks
  plans/      jobs that read the input tables and chain the operators
  streaming/  Structured Streaming jobs over arriving snapshot files
"""

__version__ = "0.1.0"
