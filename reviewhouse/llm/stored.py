"""Intermediate tables in the cluster's shared folder."""

from reviewhouse.sinks.intermediate import release, stored

__all__ = ["release", "stored"]
