"""Readers and writers for input feeds, stored tables, lookup files and the serving database."""
