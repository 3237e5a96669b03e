"""Structured Streaming jobs over staged rows arriving as files.

``versions`` resolves re-sent transactions, comparing each micro-batch with the
versions logged before, and writes a signed change log (+1 for a new winning
version, -1 for the version it replaces) that names every batch once.  The
other jobs read that log as a stream:

* ``facts``        -- the up-to-date fact table (latest winning version)
* ``daily_totals`` -- volume, fraud and loss per purchase date
* ``velocity``     -- cards with several purchases in one clock hour

Both keep signed sums per micro-batch (``sums``), so files may land in any
order and no row is too late to count.

Each query keeps its progress in its own checkpoint folder, so a stopped
job restarts where it left off without losing or repeating rows.
"""
