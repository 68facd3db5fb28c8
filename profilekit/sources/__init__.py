"""Readers and writers of the landed topic and the stored tables."""
