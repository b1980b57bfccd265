"""Readers for transfer tables, daily transfer files and store listings."""
