"""Readers and writers: typed tables, raw text, job outputs and scratch space."""
