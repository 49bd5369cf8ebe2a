"""Station-network analytics for docked bike-share systems, built on Spark.

From raw trip exports, a station-information feed and service-zone
boundaries, the library repairs corrupted station ids, cleans and enriches
trips, and computes station demand, net flow, intraday swing, capacity
strain, route and time-of-day patterns, rider comparisons and rebalancing
watch lists, with data checks that run as Spark jobs.

Modules:

- ``dockline.sources``: readers of the raw inputs, table writers.
- ``dockline.functions``: column helpers (distances, parsing, endpoints).
- ``dockline.operators``: DataFrame-to-DataFrame jobs of every layer.
- ``dockline.plans``: the composed build and one entry point per job.
- ``dockline.streaming``: continuous and incremental trip ingest.
"""

__version__ = "0.1.0"
