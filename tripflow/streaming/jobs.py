"""Registry of named streams over a lake's status topic, each with its own output and checkpoint."""

from collections.abc import Callable
from functools import partial

from tripflow.lake import Lake
from tripflow.plans.live_store import AVAILABILITY
from tripflow.streaming import alerts, availability, messages, totals
from tripflow.streaming.runner import Stream


def live_stream(lake: Lake) -> Stream:
    """Build the stream that populates the live store."""
    return availability.availability_stream(
        lake.topic.stream(lake.spark), lake.live, lake.checkpoint("availability")
    )


def _shortage_stream(lake: Lake) -> Stream:
    totals.seed_shortage_totals(lake.store("shortage"), lake.live.read(AVAILABILITY))
    return _build_store_stream(totals.shortage_stream, "shortage", lake)


def _build_store_stream(job: Callable[..., Stream], name: str, lake: Lake) -> Stream:
    return job(lake.topic.stream(lake.spark), lake.store(name), lake.checkpoint(name))


def _build_folder_stream(job: Callable[..., Stream], name: str, lake: Lake) -> Stream:
    return job(lake.topic.stream(lake.spark), lake.path(name), lake.checkpoint(name))


TOPIC_STREAMS: dict[str, Callable[[Lake], Stream]] = {
    "availability": live_stream,
    "shortage": _shortage_stream,
    "changes": partial(_build_store_stream, availability.change_log_stream, "changes"),
    "reports": partial(
        _build_store_stream, availability.distinct_reports_stream, "reports"
    ),
    "sliding": partial(_build_store_stream, availability.sliding_stream, "sliding"),
    "latest": partial(_build_store_stream, messages.latest_status_stream, "latest"),
    "ledger": partial(_build_store_stream, totals.ledger_stream, "ledger"),
    "truck_alerts": partial(
        _build_store_stream, alerts.truck_alert_stream, "truck_alerts"
    ),
    "empty_alerts": partial(
        _build_store_stream, alerts.empty_alert_stream, "empty_alerts"
    ),
    "readings": partial(_build_folder_stream, messages.readings_stream, "readings"),
    "dead_letters": partial(
        _build_folder_stream, messages.dead_letter_stream, "dead_letters"
    ),
}
