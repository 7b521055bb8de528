"""Back-office analytics for the intake, scanning, data capture and billing of order batches."""

import logging

from orderloom.plans.store import Store
from orderloom.plans.warehouse import Warehouse
from orderloom.rules import DEFAULT_RULES, Rules
from orderloom.session import build_session
from orderloom.sources.readers import Sources

__all__ = ["DEFAULT_RULES", "Rules", "Sources", "Store", "Warehouse", "build_session"]

logging.getLogger(__name__).addHandler(logging.NullHandler())
