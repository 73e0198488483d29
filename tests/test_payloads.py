"""Test payload parsing with synthetic payloads, most of them intentionally malformed."""

from tests.samples import ABSENT, MONDAY_1PM, OBSERVATION, make_payload, rows_of, table
from veleta import schemas
from veleta.operators.cleaning import with_numeric_measures
from veleta.sources import payloads, tables

# (response body, observation reject reason, monitor reading reject reason).
# A reason of None means the payload is accepted.
PAYLOAD_CASES = [
    (make_payload(), None, None),
    (make_payload(name=ABSENT, extra={"a": [1]}), None, None),
    (make_payload(main__temp=None, dt=None), None, None),
    (make_payload(main__temp="abc"), None, None),
    (make_payload(clouds=ABSENT), "missing_key", None),
    (make_payload(main__feels_like=ABSENT), "missing_key", None),
    (make_payload(main__temp=ABSENT, main__TEMP=1), "missing_key", "missing_key"),
    (make_payload(dt=ABSENT), "missing_key", "missing_key"),
    (make_payload(weather=[]), "missing_key", "missing_key"),
    (make_payload(main=None), "missing_key", "missing_key"),
    (f"[{make_payload()}]", "missing_key", "missing_key"),
    ("null", "missing_key", "missing_key"),
    (make_payload()[:-1], "invalid_json", "invalid_json"),
    (make_payload() + "}", "invalid_json", "invalid_json"),
    (make_payload().replace("14.5", "NaN"), "invalid_json", "invalid_json"),
    (make_payload().replace("14.5", "014.5"), "invalid_json", "invalid_json"),
    (make_payload().replace("nubes", "nu\tbes"), "invalid_json", "invalid_json"),
    ("", "invalid_json", "invalid_json"),
    (None, "invalid_json", "invalid_json"),
]


def responses(spark, bodies):
    rows = [
        {"request_id": i, "body": body, "outcome": "ok"}
        for i, body in enumerate(bodies)
    ]
    return table(spark, tables.RESPONSES_TABLE.schema, rows)


def test_every_response_is_either_parsed_or_rejected(spark):
    responses_df = responses(spark, [body for body, _, _ in PAYLOAD_CASES])
    accepted = {
        i: None for (i,) in rows_of(payloads.parse_observations(responses_df), "obs_id")
    }
    rejected = rows_of(payloads.ingest_rejects(responses_df), "request_id", "reason")
    assert sorted([*accepted.items(), *rejected]) == [
        (i, case[1]) for i, case in enumerate(PAYLOAD_CASES)
    ]


def test_monitor_readings_require_fewer_keys_than_observations(spark):
    rows = [
        (1, tick, MONDAY_1PM, 200, body)
        for tick, (body, _, _) in enumerate(PAYLOAD_CASES)
    ]
    actual = rows_of(
        payloads.flatten_polls(table(spark, schemas.POLLS_SCHEMA, rows)),
        "tick",
        "reason",
    )
    assert actual == [(tick, case[2]) for tick, case in enumerate(PAYLOAD_CASES)]


def test_maps_fields_to_columns_and_uses_first_weather_entry(spark):
    body = make_payload(weather=[{"description": "nubes"}, {"description": "sol"}])
    parsed_df = with_numeric_measures(
        payloads.parse_observations(responses(spark, [body]))
    )
    expected = tuple(OBSERVATION[name] for name in schemas.DATA_COLUMNS)
    assert rows_of(parsed_df, *schemas.DATA_COLUMNS) == [expected]


def test_non_numeric_text_is_not_coerced_to_null(spark):
    responses_df = responses(
        spark, [make_payload(main__temp="abc"), make_payload(main__temp=None)]
    )
    assert rows_of(payloads.parse_observations(responses_df), "temperatura") == [
        (None,),
        ("abc",),
    ]
