"""Readers and writers for stored tables, raw text files, FASTA and CSV reports."""
