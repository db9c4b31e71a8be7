"""Sales data sources: Parquet directories, relational databases, CSV drop folders and topics."""
