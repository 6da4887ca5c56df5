"""Readers and writers for text files, tables and topics."""
