"""Shared column expressions for dates, money, zones, text parsing and weather readings."""
