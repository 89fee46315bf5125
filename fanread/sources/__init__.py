"""Connections, dialects and the two read paths (JDBC and DB-API factory)."""
