"""streetpulse: street density analytics on Spark.

Turns traffic counts from unlike sensors into people-per-metre estimates for
every street, travel mode and time step: ingest and clean sensor feeds,
resample them onto a time grid, relate them to a road network, fuse them under
capacity and conservation limits, and score the result against manual tallies.

Packages:
  functions  column expressions (modalities, time, geometry, ranking)
  sources    readers and writers of the tables and raw feeds
  operators  DataFrame-to-DataFrame building blocks
  plans      whole jobs over a folder of tables
  streaming  Structured Streaming versions of the live loop
"""

__version__ = "0.1.0"
