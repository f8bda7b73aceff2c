import json
import math

from pyspark.sql import functions as F

from tests.conftest import log_frame
from wattlake.operators.bronze import bronze_rejects, bronze_rows
from wattlake.operators.silver import silver_rows


def reading(**over):
    body = {"timestamp": "2026-03-01T10:00:00Z", "site_id": "site-001",
            "building_id": "bldg-000001", "asset_id": "asset-0000001",
            "sensor_id": "sensor-01", "temperature": 21.5, "humidity": 40.0,
            "pressure": 1013.25, "vibration": 1.2, "power_consumption": 145.0,
            "operating_mode": "Normal"}
    body.update(over)
    return json.dumps({k: v for k, v in body.items() if v is not ...})


def test_bad_bodies_keep_their_row_and_are_invalid(spark):
    bodies = ['{"timestamp": "2026-03-01T10:00:00Z", "site_id": "s', "", "[1, 2]",
              b'{"site_id": "\xff\xfe", "asset_id": "a", "timestamp": "t"}', "{broken"]
    rows = bronze_rows(log_frame(spark, bodies)).collect()
    assert len(rows) == len(bodies)
    for row in rows:
        assert not row.is_valid
        assert row.site_id is None and row.asset_id is None and row.timestamp is None


def test_wrong_types_null_only_that_field(spark):
    bodies = [reading(temperature="hot", diag="x" * 3000, fw="1.2"),
              reading(temperature="23.45"),
              reading(site_id=""),
              reading(asset_id=..., Asset_ID="asset-0000001")]
    rows = {r.topic_offset: r for r in bronze_rows(log_frame(spark, bodies)).collect()}
    assert rows[0].temperature is None and rows[0].humidity == 40.0 and rows[0].is_valid
    assert rows[1].temperature is None
    assert rows[2].site_id == "" and rows[2].is_valid
    assert rows[3].asset_id is None and not rows[3].is_valid


def test_bare_nan_and_integers(spark):
    body = reading().replace('"power_consumption": 145.0', '"power_consumption": NaN')
    body = body.replace('"humidity": 40.0', '"humidity": 40')
    row = bronze_rows(log_frame(spark, [body])).first()
    assert math.isnan(row.power_consumption) and row.humidity == 40.0


def test_values_of_another_json_type_are_null(spark):
    # Bodies made up for the test: each value has the wrong type for its field.
    bodies = [reading(temperature="NaN", humidity="Infinity"),
              reading(temperature="NaN").replace('"humidity": 40.0', '"humidity": NaN'),
              reading(operating_mode=True, sensor_id={"x": 1}, building_id=[1]),
              reading(operating_mode="true", sensor_id="{x}", building_id="[1]"),
              reading(site_id=False),
              reading(operating_mode=7)]
    rows = bronze_rows(log_frame(spark, bodies)).orderBy("topic_offset").collect()
    assert rows[0].temperature is None and rows[0].humidity is None and rows[0].pressure == 1013.25
    assert rows[1].temperature is None and math.isnan(rows[1].humidity)
    assert (rows[2].operating_mode, rows[2].sensor_id, rows[2].building_id) == (None, None, None)
    assert (rows[3].operating_mode, rows[3].sensor_id, rows[3].building_id) == ("true", "{x}", "[1]")
    assert rows[4].site_id is None and not rows[4].is_valid
    assert rows[5].operating_mode == "7" and rows[5].is_valid


def test_replayed_records_collapse_but_resent_bodies_count(spark):
    body = reading()
    log = log_frame(spark, [body, body])          # offsets 0 and 1: a re-sent body
    replay = log.where(F.col("topic_offset") == 0)  # the same record delivered again
    assert bronze_rows(log.union(replay)).count() == 2


def test_rejects_list_missing_fields_in_order(spark):
    bodies = ["[1]", reading(site_id=None), reading(timestamp=None, asset_id=None), reading()]
    got = {r.topic_offset: r.missing for r in bronze_rejects(log_frame(spark, bodies)).collect()}
    assert got == {0: "timestamp,site_id,asset_id", 1: "site_id", 2: "timestamp,asset_id"}


def test_event_time_forms(spark):
    cases = {
        "2026-03-01T23:30:00+05:30": ("2026-03-01", "18"),
        "2026-03-01T10:15:00.123456Z": ("2026-03-01", "10"),
        "2026-03-01 10:15:00": ("2026-03-01", "10"),
        "2026-03-01T22:15:00-03:00": ("2026-03-02", "01"),
        "not-a-time": (None, None), "": (None, None), "NaT": (None, None),
        "01/03/2026 10:00:00": (None, None), "2026-03-01": (None, None),
        "2026-02-30T10:00:00Z": (None, None), "2026-03-01T10:00:00.1234567Z": (None, None),
    }
    bodies = [reading(timestamp=t) for t in cases]
    rows = silver_rows(bronze_rows(log_frame(spark, bodies))).orderBy("topic_offset").collect()
    assert len(rows) == len(cases)
    for row, (text, (date, hour)) in zip(rows, cases.items()):
        assert (row.date, row.hour) == (date, hour), text


def test_power_rounding_half_up_on_decimal_form(spark):
    watts = [4.99, 5.0, 145.0, -3.0, 1500.0]
    bodies = [reading(power_consumption=w) for w in watts]
    rows = silver_rows(bronze_rows(log_frame(spark, bodies))).orderBy("topic_offset").collect()
    assert [r.power_kw for r in rows] == [0.0, 0.01, 0.15, -0.0, 1.5]
    assert rows[0].pressure_hpa == 1013.25
