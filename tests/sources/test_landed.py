from pathlib import Path

from tests.support.compare import collect_values
from tests.support.rows import at, land, topic
from tidegauge.plans.web import slow_request_details
from tidegauge.sources.landed import TOPIC_RECORDS, During


def test_raw_records_are_filtered_by_arrival_time(spark, tmp_path):
    land(tmp_path / "topic_records.parquet", TOPIC_RECORDS, topic("t", list("abcd")))
    records = TOPIC_RECORDS.load(spark, During(str(tmp_path), at(2), at(3)))
    assert collect_values(records, "raw_line") == ["b", "c"]


def test_read_repartitions_single_file_but_not_directory(spark, tmp_path):
    directory = land(tmp_path, TOPIC_RECORDS, topic("t", list("abcd")))
    [file] = Path(directory).iterdir()
    parallelism = spark.sparkContext.defaultParallelism
    assert TOPIC_RECORDS.read(spark, str(file)).rdd.getNumPartitions() == parallelism
    assert TOPIC_RECORDS.read(spark, directory).rdd.getNumPartitions() == 1


def test_search_matches_json_escaped_term(spark, tmp_path):
    proxy = 'a - - [09/Mar/2025:12:00:00 +0000] "GET /q/amber HTTP/1.1" 200 1 "-" "C (os; x)"'
    server = (
        '{"timestamp": "2025-03-09 12:00:00", "trace_id": "\\u0061mber", "delay": 2}'
    )
    records = topic("proxy_access", [proxy]) + topic("app_server", [server], first_id=2)
    land(tmp_path / "topic_records.parquet", TOPIC_RECORDS, records)
    assert collect_values(
        slow_request_details(spark, str(tmp_path), "amber"), "delay"
    ) == [2.0]
