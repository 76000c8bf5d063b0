"""Reconcile restaurant sales across POS tills, a delivery platform and the ledger with Spark."""

from daytally.errors import InputError
from daytally.rules import RingUpWindow, Rules, Tolerance

__all__ = ["InputError", "RingUpWindow", "Rules", "Tolerance"]
