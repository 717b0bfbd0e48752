"""DataFrame-to-DataFrame operators: snapshots, segments, flows, statistics, relational helpers."""
