"""Persistent event logs for job runs."""

import logging
from datetime import datetime, timezone

from viewloom.storage.files import Location, generate_unique_name

logger = logging.getLogger(__name__)

SUCCEEDED = "succeeded"
FAILED = "failed"
_RUN_SCOPE = "run"


class RunLog:
    """Event log for a run. Uses one JSON file per event so a crash cannot corrupt earlier ones."""

    def __init__(self, location: Location):
        self.location = location

    def record(self, step: str, status: str = SUCCEEDED, **details) -> None:
        """Record the outcome of a step."""
        now = datetime.now(timezone.utc)
        event = {
            "step": step,
            "status": status,
            "at": now.isoformat(),
            "details": details,
        }
        (
            self.location / f"{now:%Y%m%dT%H%M%S%f}{generate_unique_name('-')}.json"
        ).write_json(event)
        level = logging.WARNING if status == FAILED else logging.INFO
        logger.log(level, "%s %s: %s (%s)", step, status, details, self.location.uri)

    def finish(self, succeeded: bool, **details) -> None:
        """Record the final status of the run."""
        self.record(_RUN_SCOPE, SUCCEEDED if succeeded else FAILED, **details)

    def events(self) -> list[dict]:
        """Return all events in chronological order."""
        return [(self.location / name).read_json() for name in self.location.names()]

    def finished_steps(self) -> set[str]:
        """Return the steps that succeeded and can be skipped on restart."""
        return {
            event["step"] for event in self.events() if event["status"] == SUCCEEDED
        }

    def status(self) -> str | None:
        """Return the run's latest final status, or None if it is in progress or was interrupted."""
        run_statuses = [
            event["status"] for event in self.events() if event["step"] == _RUN_SCOPE
        ]
        return run_statuses[-1] if run_statuses else None
