import json
import math

import pytest

from tests.comparing import read_pandas
from tests.samples import MONDAY_1PM, rows_of
from veleta import schemas
from veleta.jobs import ingestion as jobs
from veleta.plans.ingestion import load_records
from veleta.sources import records, tables
from veleta.sources.datasets import read_table

# Synthetic CSV lines: one valid and two intentionally invalid.
VALID_LINE = '7,"San ""José"", Sur", 20.5 ,n/a,,22,70,1011, nubes ,2.5,40,2024-01-01T08:00:00-05:00'
TRUNCATED_LINE = "8,Cali,20.5"
INVALID_DATE_LINE = "9,Cali,1,1,1,1,1,1,sol,1,1,2023-02-29 00:00:00"


def test_loads_csv_and_quarantines_invalid_lines(store, tmp_path):
    path = tmp_path / "dump.csv"
    lines = [
        ",".join(schemas.RECORDS_SCHEMA.names),
        VALID_LINE,
        "",
        TRUNCATED_LINE,
        VALID_LINE,
        INVALID_DATE_LINE,
    ]
    path.write_text("\r\n".join(lines), "utf-8")
    expected_row = (
        7,
        'San "José", Sur',
        20.5,
        None,
        None,
        22,
        70,
        1011,
        " nubes ",
        2.5,
        40,
        MONDAY_1PM,
    )
    assert rows_of(load_records(store, str(path), "csv", "first")) == [
        expected_row,
        expected_row,
    ]
    assert rows_of(store.read(tables.RECORD_REJECTS_TABLE)) == [
        (f"file:{path}", TRUNCATED_LINE, "malformed"),
        (f"file:{path}", INVALID_DATE_LINE, "bad_time"),
    ]


def test_loads_dicts_like_json_lines(spark):
    record = {
        "obs_id": 7,
        "temperatura": 20.5,
        "humedad": math.nan,
        schemas.EVENT_TIME: MONDAY_1PM,
    }
    loaded_df = records.load_observations(spark, [{**record, "ciudad": None}])
    assert rows_of(loaded_df, *record, "ciudad") == [(7, 20.5, None, MONDAY_1PM, None)]


def test_unknown_format_raises_value_error(spark, tmp_path):
    with pytest.raises(ValueError, match="xml"):
        records.load_observations(spark, str(tmp_path), "xml")


def test_json_export_round_trips(spark, odd_dir, tmp_path):
    history_df = read_table(spark, odd_dir, "weather_history")
    records.export_json_documents(history_df, str(tmp_path / "export"))
    loaded_df = records.load_observations(spark, str(tmp_path / "export"))
    assert rows_of(loaded_df) == rows_of(history_df, *schemas.RECORDS_SCHEMA.names)


@pytest.mark.parametrize("tables_in", ["odd_dir", "empty_dir"])
def test_documents_are_strict_json_with_every_column(spark, request, tables_in):
    def to_json_value(value):
        if hasattr(value, "isoformat"):
            return None if str(value) == "NaT" else value.isoformat(" ")
        return None if isinstance(value, float) and math.isnan(value) else value

    data_dir = request.getfixturevalue(tables_in)
    history_rows = (
        read_pandas(data_dir, "weather_history")
        .sort_values("obs_id")
        .to_dict("records")
    )
    exported_rows = (
        jobs.export_json_documents(spark, data_dir).orderBy("obs_id").collect()
    )
    for exported_row, history_row in zip(exported_rows, history_rows, strict=True):
        fields = exported_row.asDict()
        document = json.loads(fields.pop("document"), parse_constant=pytest.fail)
        assert document == {
            name: to_json_value(value) for name, value in history_row.items()
        }
        assert fields.items() <= document.items()


def test_export_retries_in_new_directory_and_does_not_overwrite_completed_output(
    spark, week, tmp_path
):
    (tmp_path / "export").mkdir()
    path = str(tmp_path / "export")
    output_dirs = [
        records.export_json_documents(df, path) for df in (week, week.limit(1))
    ]
    assert (
        output_dirs == [f"{tmp_path}/export.1"] * 2
        and spark.read.text(output_dirs[0]).count() == 9
    )
