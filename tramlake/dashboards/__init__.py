"""Queries that compute the data for each dashboard chart.

Throughout this package, ``usage`` has one row per vehicle and hour, and ``readings`` has one row per weather
location and hour. Both can come from the warehouse views or directly from the input tables.
"""
