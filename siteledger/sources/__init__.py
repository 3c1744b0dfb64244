"""Readers and writers at the edges of the jobs: lake tables, JDBC, CSV
snapshots and the partitioned report tables the jobs publish to."""
