"""Readers for the tables, landed files and message logs the jobs consume."""
