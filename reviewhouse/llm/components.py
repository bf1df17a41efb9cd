"""Connected components of a link table."""

from reviewhouse.operators.components import components

__all__ = ["components"]
