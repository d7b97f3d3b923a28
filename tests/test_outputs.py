"""Jobs that write: what they return can be read back from where they wrote."""

import os

import pytest

from tidewater.plans import ads, connectors, orders, sensor_windows, sensors, words
from tidewater.sources.tables import read_table

JOBS = {
    "word counts": (words.batch_word_count, "output_dir", ""),
    "payment matches": (orders.order_receipt_reconciliation, "output_dir", ""),
    "blacklist": (ads.ad_click_flood_users, "blacklist_dir", "label=blacklist"),
    "late readings": (sensor_windows.late_rows, "output_dir", "label=late"),
    "split": (sensors.sensor_threshold_split, "output_dir", ""),
    "rise alerts": (sensors.sustained_rise_alert, "output_dir", "label=alert"),
}


def rows(frame, columns):
    return sorted(map(str, frame.select(columns).collect()))


@pytest.mark.parametrize("name", JOBS)
def test_written_output_is_the_result(spark, sf001, tmp_path, name):
    job, argument, part = JOBS[name]
    target = str(tmp_path / "out")
    result = job(spark, sf001, **{argument: target})
    written = spark.read.parquet(os.path.join(target, part))
    assert rows(written, result.columns) == rows(result, result.columns)
    assert rows(job(spark, sf001), result.columns) == rows(result, result.columns)


def test_all_readings_go_to_the_main_output(spark, sf001, tmp_path):
    everything = read_table(spark, sf001, "sensor_readings")
    sensors.sensor_jump_alert(spark, sf001, main_dir=str(tmp_path / "jump"))
    sensors.sustained_rise_alert(spark, sf001, output_dir=str(tmp_path / "rise"))
    for name in ("jump", "rise"):
        written = spark.read.parquet(str(tmp_path / name / "label=main"))
        assert rows(written, ["seq", "ts", "vc"]) == rows(everything, ["seq", "ts", "vc"])


def test_messages_and_documents_are_written(spark, sf001, tmp_path):
    result = connectors.sensor_json_publish(spark, sf001, target=str(tmp_path / "topic"))
    assert rows(spark.read.parquet(str(tmp_path / "topic")), ["value"]) == rows(result, ["value"])
    documents = connectors.sensor_search_export(spark, sf001, output_dir=str(tmp_path / "bulk"))
    assert spark.read.text(str(tmp_path / "bulk")).count() == 2 * documents.count()
