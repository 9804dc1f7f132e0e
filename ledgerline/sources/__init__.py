"""Sources and sinks: message topics, result collections, the relational table, CSV files."""
