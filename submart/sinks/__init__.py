"""Sinks that publish results atomically, so readers never see a job's partial output."""
