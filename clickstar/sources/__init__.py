"""Sources and sinks: topic records, event files, stored tables and JDBC."""
