"""Readers and writers: tables, text files, messages, models and stored state."""
