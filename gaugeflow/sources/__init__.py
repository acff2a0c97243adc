"""Readers and writers: topic records, series text files, window configuration and the readings store."""
