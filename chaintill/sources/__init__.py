"""Readers and writers: Parquet tables, node exports, JSON-RPC, JDBC and metric scrapes."""
