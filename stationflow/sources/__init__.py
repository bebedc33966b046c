"""Readers and writers: station files, landings, stored tables."""
