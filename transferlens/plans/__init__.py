"""Reporting windows, report requests, the four reports and the report job."""
