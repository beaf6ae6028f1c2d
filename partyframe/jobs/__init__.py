"""Batch jobs that read from input locations and write ``StoredTable`` tables to an output directory."""
