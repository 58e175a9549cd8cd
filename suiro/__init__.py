"""suiro: incremental data pipelines on Spark DataFrames.

The library maintains keyed tables from change feeds (SCD type 1 and 2),
merges forecasts and headlines into stored tables, builds time-zone-aware
daily reports, and serves exact nearest-neighbour search over embedded
text.  Everything is expressed with the DataFrame API so Catalyst plans the
work; Python runs inside tasks only where NumPy does the vector math.

Sub-packages:

* ``functions`` - column expressions (time parsing, JSON, text embedding).
* ``sources``   - reading the landed tables and files, writing stored tables.
* ``operators`` - reusable DataFrame-to-DataFrame operators (merge, CDC,
  quality rules, kNN, ranking).
* ``streaming`` - Structured Streaming wrappers around the batch operators.
* ``plans``     - the assembled jobs for users, weather and news.
"""

__version__ = "0.1.0"
