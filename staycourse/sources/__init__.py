"""Readers and writers for tables, delimited files, model bundles and job output directories."""
