"""Reading and writing tables."""
from netframe.sources.payments import (
    PAYMENT_TABLES, current_transfers, graph_transfers, load, settled,
)

__all__ = [
     "PAYMENT_TABLES", "load",
    "current_transfers", "settled", "graph_transfers",
]
