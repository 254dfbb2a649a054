"""Readers and writers: delimited rating lines, CSV folders, split folders."""
