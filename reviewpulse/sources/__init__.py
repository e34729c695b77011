"""Sources and sinks: labelled CSV files, JSON lines, and message topics."""
