"""Stream forms of stateful jobs.

The first jobs store the rows of new files as they land, each delivery once, and
then compute over all stored rows.  Files may land in any order and number, and a
busy key is spread over tasks as in the table forms, whose results these equal.

The others compute as rows arrive: they replay a table in its arrival order,
keep state between batches, and give results with the batch that completes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.plans.counters import count_window_means
from rillet.plans.people import latest_label
from rillet.plans.sensor_alerts import jump_alerts
from rillet.session import run_folder
from rillet.sources.landing import END_OF_INPUT, replay, stream_table_files
from rillet.sources.tables import read_table
from rillet.streaming.batches import batch_results, land
from rillet.streaming.joins import session_pairs_stream
from rillet.streaming.screening import screening_totals
from rillet.streaming.state import hottest_window_stream, jump_alerts_stream
from rillet.streaming.views import stream_sql


def _landed(spark: SparkSession, folder: str, name: str, work: str) -> DataFrame:
    schema = read_table(spark, folder, name).schema
    return land(stream_table_files(spark, folder, name, schema), ["seq"], f"{work}/{name}")


def temperature_jump_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Jump alerts over the landed reading files."""
    return jump_alerts(_landed(spark, folder, "sensor_readings", run_folder(spark, "jump-alerts")))


def count_window_average_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Count-window means over the landed counter files."""
    return count_window_means(_landed(spark, folder, "counter_values", run_folder(spark, "count-windows")))


def people_latest_label_stream(spark: SparkSession, folder: str) -> DataFrame:
    """As-of labels over landed people and label-update files."""
    work = run_folder(spark, "latest-labels")
    return latest_label(_landed(spark, folder, "work_people", work), _landed(spark, folder, "code_updates", work))


END_MS = int(END_OF_INPUT.timestamp() * 1000)


def hottest_reading_windows_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The hottest reading per sensor in 10 s windows sliding by 5 s, given as the stream's watermark passes each window."""
    work = run_folder(spark, "hottest-windows")
    readings = read_table(spark, folder, "sensor_readings").select("seq", "id", "name", "ts_ms", "temperature")
    # The last row closes all windows; its own stays open and gives no result.
    last = {"name": "", "ts_ms": END_MS, "temperature": 0.0}
    return batch_results(hottest_window_stream(replay(readings, "seq", f"{work}/input", last)), work)


def temperature_jump_ttl_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Jump alerts given with each reading's batch; a sensor's remembered value expires after 1 second."""
    work = run_folder(spark, "jump-alerts")
    readings = replay(read_table(spark, folder, "sensor_readings"), "seq", f"{work}/input")
    return batch_results(jump_alerts_stream(readings, ttl_ms=1_000), work)


PAIRS_VIEW = "people_update_sessions"
PAIRS_SQL = f"""
SELECT left.seq, right.seq AS update_seq, left.id, left.name, right.label, left.address, left.price, session_start, session_end
FROM {PAIRS_VIEW}
"""


def people_window_join_stream(spark: SparkSession, folder: str) -> DataFrame:
    """People and label updates of the same code within shared 1 s-gap sessions, joined while both tables stream in."""
    work = run_folder(spark, "session-join")
    people, updates = (
        replay(read_table(spark, folder, table), "seq", f"{work}/{table}", {"code": 0, time: END_OF_INPUT})
        for table, time in (("work_people", "event_ts"), ("code_updates", "update_ts"))
    )
    pairs = session_pairs_stream(people, updates, "code", "event_ts", "update_ts")
    return batch_results(stream_sql(spark, pairs, PAIRS_VIEW, PAIRS_SQL), work)


def screening_counters_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Normal, abnormal and total readings as they stood after each landing of reading lines."""
    work = run_folder(spark, "screening-counters")
    return screening_totals(replay(read_table(spark, folder, "reading_lines"), "landed", f"{work}/input"), work)
