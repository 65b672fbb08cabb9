"""Readers and writers: raw text inputs, the rating log, exported lists and stored tables."""
