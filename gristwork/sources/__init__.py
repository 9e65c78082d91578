"""Readers and writers: input tables, text files, cell tables and committed outputs."""
