"""Readers and writers: CSV, nested JSON, landing tables, stored tables and JDBC."""
