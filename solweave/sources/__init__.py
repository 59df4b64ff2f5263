"""Readers and writers: stored tables, the plant registry file, the keyed
topic log and the weather service's raw responses."""
