"""Streaming entry points. Each takes a session, a ``source`` folder and a ``target`` lake.

A stream processes the files that have arrived since its last run on that target and returns its
updated output table. No stream uses a watermark, so late rows are never dropped and each stream
produces the same result as a batch job over the same rows.
"""

from opslake.streaming.monitors import (
    stream_alarm_bursts,
    stream_hourly_intake,
    stream_rule_monitor,
)
from opslake.streaming.tables import (
    stream_current_incidents,
    stream_kpi_refresh,
    stream_landing_ingest,
    stream_writeback_sync,
)

__all__ = [
    "stream_alarm_bursts",
    "stream_current_incidents",
    "stream_hourly_intake",
    "stream_kpi_refresh",
    "stream_landing_ingest",
    "stream_rule_monitor",
    "stream_writeback_sync",
]
