"""Readers and writers of the tables and streams the jobs consume and produce."""
