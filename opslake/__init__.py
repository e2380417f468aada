"""Service-operations analytics on Spark: accounts, incidents, orders and field technicians.

The entry points live in :mod:`opslake.reports` (read only), :mod:`opslake.jobs` (batch jobs that
write) and :mod:`opslake.streaming`. The DataFrame logic behind them is in :mod:`opslake.plans`.
"""

from opslake.model import Model
from opslake.sources.lake import Lake

__all__ = ["Lake", "Model"]
