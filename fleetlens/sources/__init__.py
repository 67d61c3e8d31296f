"""Sources and sinks: stored tables, the JSON-lines point log, CSV series and table maintenance."""
