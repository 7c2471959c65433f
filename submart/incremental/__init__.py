"""Incrementally update stored tables from the change logs and the feed, avoiding full reloads.

Each job bootstraps an empty target from the extract, reads only new files, writes only changed rows, and publishes
all its tables atomically. Duplicate or late delivery of rows does not change the result.
"""
