"""fleetfx: Spark jobs for vehicle incident histories and US-dollar exchange-rate feeds.

The library is a set of plain functions from DataFrame to DataFrame:

* ``fleetfx.sources`` reads the inputs: typed tables, headerless incident CSV
  lines, raw JSON rate snapshots, JDBC tables and HTTP feeds.
* ``fleetfx.functions`` holds column expressions (feed dates, numeric text,
  VIN checks) that stay inside Spark's code generation.
* ``fleetfx.operators`` holds the analytics: the make/year donor rule and the
  accident report, rate closes and rankings, feed health, sketches.
* ``fleetfx.plans`` wires operators to tables by name; every function there
  takes ``(spark, tables_dir)`` and returns a DataFrame.
* ``fleetfx.streaming`` holds the incremental (Structured Streaming) jobs.
"""

__version__ = "0.1.0"
