"""Readers and writers: input tables, the slot file, chat envelopes."""
