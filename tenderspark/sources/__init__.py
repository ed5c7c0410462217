"""Readers that turn stored tables, landed files and saved pages into typed DataFrames."""
