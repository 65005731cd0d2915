"""Sources and sinks: Parquet directories, SQL databases, warehouse tables and scratch storage."""
