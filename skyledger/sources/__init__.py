"""Readers and writers: the observation feed, API payloads, landed JSON, CSV batches, JDBC."""
