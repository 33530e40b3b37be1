"""Jobs that incrementally update tables from files that arrived since the last run.

Each job is a Structured Streaming query that processes a directory's new files in micro-batches
and then stops, so it can be scheduled like a batch job. Sources deliver corrections weeks after
the fact, so there are no watermarks and late-arriving rows are never dropped.
"""
