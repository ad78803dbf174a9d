"""Readers: declared-schema tables, the lake layout and parallel JDBC extraction."""
