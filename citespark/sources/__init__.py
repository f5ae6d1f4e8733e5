"""Readers and writers: parsed tables, XML fragments and files, CSV, stored tables."""
