"""zonerate: zone match-rate analytics for a ride-hailing marketplace on Spark.

A matching engine tries every open (request, driver) pair every few seconds
and logs each try. This library turns that log into match rates per zone,
grid cell and time period, answers tables of smoothed-rate requests with an
as-of join over stored rates, and audits the log for duplicates, late rows and
gaps. Every job is a DataFrame plan (batch) or a Structured Streaming query.

Layout:
  functions/  column expressions: WKT rings, point-in-polygon, line grammar,
              JSON probe decoding, grid cells
  sources/    readers for zone files, match files and topics, rate documents,
              probe requests; writers for rate tables and JSON exports
  operators/  DataFrame -> DataFrame steps: points, zone join, rates, as-of
              history, log audits, approximate and learned summaries
  plans/      whole jobs over a folder of tables, one function per job
  streaming/  Structured Streaming jobs and the file stream they read
"""

__version__ = "0.1.0"
