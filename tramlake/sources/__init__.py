"""Readers for input tables, landed feed files and static GTFS feeds."""
