"""Data sources and sinks: CSV deliveries, Parquet inputs and table stores."""
