"""Sources and sinks for log files, topics, tables and saved models."""
