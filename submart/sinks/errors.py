"""Exceptions raised to stop a job before it uses an invalid target."""


class InvalidTargetError(Exception):
    """A target folder or catalog schema is unexpectedly empty or already used for another purpose."""
