"""Settings shared by the jobs."""

from __future__ import annotations

from datetime import datetime, timezone

# The instant stamped into created_at and posted_at by the jobs run against stored tables.
# Pass run_ts explicitly to stamp another instant; capture it once per run.
RUN_TS = datetime(2026, 7, 1, 0, 0, 0, tzinfo=timezone.utc)

# Fuzzy-match threshold of the documented matcher.
MATCH_THRESHOLD = 85
