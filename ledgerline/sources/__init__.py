"""Typed reads and writes: tables, rate-service payloads, JDBC and layouts."""
