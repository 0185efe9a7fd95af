"""Tables written once and read again, to cut lineage between steps."""

from keyedflow.session import stored

__all__ = ["stored"]
