"""windlytics: wind-observation analytics on Spark DataFrames and Structured Streaming.

The package turns raw weather-station inputs (monthly station snapshot files, an hourly
archive whose layout differs per object, weather-service responses, a message topic and an
exported observation index) into a station catalog, daily wind documents per location and a
sliding "stoke" score that is high where the wind is strong and steady.

Layout:

* ``functions``  column expressions (wind cleaning, decimal parsing, the stoke formula, instants)
* ``sources``    readers for the raw tables, text objects, catalog files, topics and indexes
* ``sinks``      writers for daily documents, catalogs, topics and keyed upsert tables
* ``operators``  DataFrame -> DataFrame building blocks (layouts, parsing, joins, aggregates)
* ``plans``      whole jobs over a folder of tables, one function per job
* ``streaming``  Structured Streaming jobs (ingest, scores, latest-score table, daily upkeep)
"""

__version__ = "0.1.0"
