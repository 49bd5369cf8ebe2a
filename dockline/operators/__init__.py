"""DataFrame-to-DataFrame jobs: ingest, stations, trips, flows, zones, marts,
checks and analyses. Each function takes DataFrames and returns a lazy
DataFrame; nothing here writes or collects."""
