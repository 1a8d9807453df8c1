"""Readers that turn stored tables and streams into typed DataFrames."""
