"""Sources and sinks: stored tables, message topics and the raw layer."""
