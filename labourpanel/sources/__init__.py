"""Readers and writers: input tables, agency payloads, CSV files, stored tables and databases."""
