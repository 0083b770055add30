"""Readers and writers: downloaded files, the lake, the warehouse and exports."""
