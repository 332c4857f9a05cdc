"""Feed parsing tests. The messages and payloads are synthetic, and most are deliberately corrupted."""

from tests.builders import (
    BASE_EPOCH_SECONDS,
    make_df,
    make_timestamp,
    make_messages_df,
    make_feed_payload,
    rows,
    make_status,
    values,
)
from tripflow.schemas import INFORMATION_SNAPSHOT, STATUS_POLL
from tripflow.sources import feeds
from tripflow.streaming.messages import dead_letters


def make_snapshots_df(spark, schema, payloads):
    return make_df(
        spark,
        schema,
        [
            (index, make_timestamp(index), payload)
            for index, payload in enumerate(payloads)
        ],
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    invalid_counts = [3.7, 3.0, "3", True, None, [3], {"n": 3}, 2**31]
    parsed_df = feeds.readings(
        make_messages_df(
            spark, [make_status("a", bike_count, 5) for bike_count in invalid_counts]
        )
    )
    columns = (
        "station_id",
        "num_bikes_available",
        "num_docks_available",
        "fetched_at",
        "event_time",
    )
    assert rows(parsed_df, *columns) == [
        ("a", None, 10, BASE_EPOCH_SECONDS + 5, make_timestamp(5))
    ] * len(invalid_counts)


def test_station_ids_are_parsed_as_strings(spark):
    raw_ids = [
        "1903998756008763591",
        1903998756008763591,
        "007",
        "true",
        "{x",
        True,
        ["a"],
        {"a": 1},
    ]
    expected = [
        "1903998756008763591",
        "1903998756008763591",
        "007",
        "true",
        "{x",
        None,
        None,
        None,
    ]
    parsed_df = feeds.readings(
        make_messages_df(
            spark, [make_status(station_id, 1, 0) for station_id in raw_ids]
        )
    )
    assert rows(parsed_df, "topic_offset", "station_id") == list(enumerate(expected))


def test_numeric_ids_preserve_their_original_text(spark):
    numeric_ids = ["2041.10", "1e3", "-0", "12345678901234567890123.50"]
    entries = [f'{{"station_id" : {station_id}}}' for station_id in numeric_ids]
    assert rows(
        feeds.readings(make_messages_df(spark, entries)), "topic_offset", "station_id"
    ) == list(enumerate(numeric_ids))
    payload = f'{{"last_updated": 1, "data": {{"stations": [{", ".join(entries)}]}}}}'
    for parse, schema in (
        (feeds.parse_polls, STATUS_POLL),
        (feeds.parse_information, INFORMATION_SNAPSHOT),
    ):
        assert (
            parse(make_snapshots_df(spark, schema, [payload]))
            .select("entries.station_id")
            .first()[0]
            == numeric_ids
        )


def test_dead_letter_reports_first_matching_reason(spark):
    valid_json = '{"station_id": "a", "num_bikes_available": 1, "last_reported": 0}'
    malformed_messages = [
        "",
        "null",
        "[]",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + "x",
        valid_json + valid_json,
        valid_json.replace('"', "'"),
    ]
    malformed_messages += [
        valid_json + ', "more": 1',
        valid_json.replace("1", '"one"')[:-1],
        valid_json.replace("1", "NaN"),
    ]
    malformed_messages += [
        valid_json + ',{"_end":true}',
        f'{valid_json}],"items":[{valid_json}',
        valid_json.replace('"a"', "01.5"),
    ]
    cases = [
        (None, "no_value"),
        *((text, "malformed") for text in malformed_messages),
        ("{}", "no_station"),
        (valid_json.replace("station_id", "Station_Id"), "no_station"),
        (make_status("a", None, 0, last_reported=-1), "no_event_time"),
        (make_status("a", 1, 0, last_reported=253_402_300_800), "no_event_time"),
        (make_status("a", "3", 0), "no_bike_count"),
    ]
    valid_messages = [
        valid_json,
        f" {valid_json}\n",
        make_status("a", -1, 0, note="x" * 100_000),
    ]
    dead_letters_df = dead_letters(
        make_messages_df(spark, [body for body, _ in cases] + valid_messages)
    )
    assert rows(dead_letters_df, "topic_offset", "reason") == list(
        enumerate(reason for _, reason in cases)
    )


def test_skipped_poll_reports_first_matching_reason(spark):
    expected_reasons = {
        None: "no_payload",
        "<html>down</html>": "malformed",
        make_feed_payload(make_status("a", 1, 0), last_updated=1)[:-1]: "malformed",
        make_feed_payload(make_status("a", 1, 0)): "no_last_updated",
        make_feed_payload(make_status("a", 1, 0), last_updated=1.5): "no_last_updated",
        '{"last_updated": 1, "data": {"stations": {}}}': "no_station_list",
        make_feed_payload(last_updated=1): None,
        make_feed_payload(7, make_status("a", "many", 0), last_updated=1): None,
    }
    parsed_df = feeds.parse_polls(
        make_snapshots_df(spark, STATUS_POLL, expected_reasons)
    )
    assert rows(parsed_df, "poll_id", "reason") == list(
        enumerate(expected_reasons.values())
    )


def test_information_snapshot_is_accepted_or_rejected_as_a_whole(spark):
    valid_entry = {"station_id": "a", "short_name": "2041.10"}
    expected_reasons = {
        None: "no_payload",
        make_feed_payload(valid_entry)[:-2]: "malformed",
        '{"error": "busy"}': "no_station_list",
        make_feed_payload(valid_entry, {"name": "no id"}): "entry_without_id",
        make_feed_payload(valid_entry, None): "entry_without_id",
        make_feed_payload(valid_entry, valid_entry): "repeated_id",
        make_feed_payload(
            {"station_id": "b", "lat": "north", "lon": {"deg": 1}}, {"station_id": "c"}
        ): None,
    }
    parsed_df = feeds.parse_information(
        make_snapshots_df(spark, INFORMATION_SNAPSHOT, expected_reasons)
    )
    assert rows(parsed_df, "snapshot_id", "reason") == list(
        enumerate(expected_reasons.values())
    )
    assert values(feeds.explode_information_entries(parsed_df), "gbfs_station_id") == [
        "b",
        "c",
    ]
