"""Intermediate tables on the session's shared storage, which cut a plan's lineage."""

from feedyard.session import stored

__all__ = ["stored"]
