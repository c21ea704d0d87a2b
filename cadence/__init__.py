"""cadence: PySpark analytics for music play events, in batch and Structured Streaming.

Subpackages: `functions` (column expressions), `sources` (readers and
writers), `operators` (DataFrame operators), `streaming` (stateful stream
jobs) and `plans` (end-to-end jobs taking a session and a tables folder).
"""
