"""Sources and sinks: datasets, topics, tables, the raw archive and SQL databases."""
