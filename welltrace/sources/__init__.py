"""Readers and writers: labelled tables, the message topic, the prediction log."""
