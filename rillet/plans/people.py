"""Enrichment of person records with code labels: joins, broadcast lookups,
side files, as-of labels, dimension merges and window joins with the label
update stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import first_code_point, trim_control
from rillet.operators.joins import as_of_latest, broadcast_if_small, last_per_key, lookup, session_pairs, window_pairs
from rillet.operators.keyed import with_previous
from rillet.operators.sequence import shared
from rillet.session import run_folder
from rillet.sources import snapshots
from rillet.sources.tables import code_labels, code_updates, order_width, work_people

PERSON = ["seq", "id", "name", "label", "address", "price"]
JOINED = ["seq", "update_seq", "id", "name", "label", "address", "price"]
MISS = "x"


def _time_width(spark: SparkSession, folder: str) -> int:
    """Bucket width in microseconds of event time for per-code sequences."""
    return order_width(spark, folder, "work_people", F.unix_micros("event_ts"))


def file_labels(labels: DataFrame) -> DataFrame:
    """Per code, the label of its last line (as stored, null included)."""
    return last_per_key(labels, "code", "label", "line_no", "label")


def code_join(people: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner equi-join on code: one row per person and matching label line."""
    lines = broadcast_if_small(labels.where(F.col("code").isNotNull()).select("code", "line_no", "label"))
    return people.join(lines, "code").select("seq", "line_no", "id", "name", "label", "address", "price")


def people_code_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each person record with every label line of its code."""
    return code_join(work_people(spark, folder, "id", "name", "code", "address", "price"), code_labels(spark, folder))


def label_lookup(people: DataFrame, labels: DataFrame, default: str | None = MISS) -> DataFrame:
    """One row per person with the last label line of its code, or ``default``."""
    return lookup(people, file_labels(labels), "code", "label", default).select(*PERSON)


def people_label_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each person labelled from the broadcast code table, 'x' for a miss."""
    return label_lookup(work_people(spark, folder, "id", "name", "code", "address", "price"), code_labels(spark, folder))


def side_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a side file of ``code,label`` lines with their line numbers."""
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.posexplode(F.split("value", "\n", -1)).alias("pos", "line"))
    parts = F.split("line", ",", 2)
    return lines.select(
        F.get(parts, 0).try_cast("int").alias("code"),
        F.get(parts, 1).alias("label"),
        (F.col("pos") + 1).cast("long").alias("line_no"),
    )


def side_file_labels(lines: DataFrame) -> DataFrame:
    """Per code, the first character of the trimmed label of its last usable line."""
    first = first_code_point(trim_control("label"))
    usable = lines.withColumn("_c", first).where(F.col("_c").isNotNull() & (F.length("_c") > 0))
    return last_per_key(usable, "code", "_c", "line_no", "label")


def label_from_side_file(people: DataFrame, lines: DataFrame) -> DataFrame:
    """Label people from side-file lines shipped to every task, default 'x'."""
    return lookup(people, side_file_labels(lines), "code", "label", MISS).select(*PERSON)


def people_label_side_file(spark: SparkSession, folder: str) -> DataFrame:
    """People labelled with the first character of their code's side-file label."""
    return label_from_side_file(work_people(spark, folder, "id", "name", "code", "address", "price"), code_labels(spark, folder))


def spend_summary(people: DataFrame, labels: DataFrame) -> DataFrame:
    """Price totals per label after the lookup with default 'x' (exact decimal sums)."""
    labelled = label_lookup(people, labels)
    total = F.sum(F.col("price").cast("decimal(38,12)")).cast("double")
    out = labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("id").alias("n_people"), total.alias("total_price")
    )
    return out.withColumn("avg_price", F.col("total_price") / F.col("n"))


def label_spend_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per label: records, distinct people, total and mean price."""
    return spend_summary(work_people(spark, folder, "id", "name", "code", "address", "price"), code_labels(spark, folder))


def miss_report(people: DataFrame, labels: DataFrame) -> DataFrame:
    """People whose code has no label line, per code."""
    codes = broadcast_if_small(labels.where(F.col("code").isNotNull()).select("code").distinct())
    missing = people.join(codes, "code", "left_anti")
    return missing.groupBy("code").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("id").alias("n_people"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


def enrichment_miss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per code without a label line: records, people and time range."""
    return miss_report(work_people(spark, folder, "id", "code", "event_ts"), code_labels(spark, folder))


def latest_label(people: DataFrame, updates: DataFrame, width: int | None = None) -> DataFrame:
    """Each person with the label its code had when the record happened."""
    r = as_of_latest(people, updates, "code", "event_ts", "update_ts", "seq", ["label"], width=width)
    return r.select(
        "seq", "id", "name", "code", F.col("_asof.label").alias("label"), "address", "price", "event_ts",
        F.col("_asof._time").alias("label_ts"),
    )


def people_latest_label(spark: SparkSession, folder: str) -> DataFrame:
    """As-of enrichment from the label update stream; later updates never revise a record."""
    return latest_label(work_people(spark, folder), code_updates(spark, folder), width=_time_width(spark, folder))


def label_history(updates: DataFrame, width: int | None = None) -> DataFrame:
    """Validity range of every update: from its time to the next update of the code."""
    u = updates.withColumn("_ut", F.unix_micros("update_ts"))
    u = with_previous(u, ["code"], ["_ut", "seq"], F.col("update_ts"), "valid_to", width=width, descending=True)
    return u.select("code", "seq", "label", F.col("update_ts").alias("valid_from"), "valid_to")


def code_label_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per code, consecutive validity ranges of its labels from the update stream."""
    return label_history(code_updates(spark, folder), width=order_width(spark, folder, "code_updates", F.unix_micros("update_ts")))


DIMENSION_SCHEMA = "code int, label string, source string, updated_at timestamp"


def merge_updates(dimension: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply label updates (in update time, then seq order) to a dimension keyed by code."""
    last = updates.where(F.col("code").isNotNull()).groupBy("code").agg(
        F.max_by(F.struct("label", "update_ts"), F.struct("update_ts", "seq")).alias("_u")
    )
    merged = dimension.join(last, "code", "full_outer")
    has_update = F.col("_u").isNotNull()
    return merged.select(
        "code",
        F.when(has_update, F.col("_u.label")).otherwise(F.col("label")).alias("label"),
        F.when(has_update, F.lit("update")).otherwise(F.col("source")).alias("source"),
        F.when(has_update, F.col("_u.update_ts")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def dimension_from_file(labels: DataFrame) -> DataFrame:
    return file_labels(labels).select(
        "code", "label", F.lit("file").alias("source"), F.lit(None).cast("timestamp").alias("updated_at")
    )


def merge_into_dimension(spark: SparkSession, table: str, labels: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into the dimension table at ``table`` (seeded from the label file)."""
    now = snapshots.current(spark, table, DIMENSION_SCHEMA)
    base = dimension_from_file(labels) if now is None else now
    return snapshots.commit(spark, table, merge_updates(base, updates), DIMENSION_SCHEMA)


def code_label_current(spark: SparkSession, folder: str) -> DataFrame:
    """The current label of every code after merging the update stream into the file labels."""
    table = run_folder(spark, "code_label_current")
    return merge_into_dimension(spark, table, code_labels(spark, folder), code_updates(spark, folder))


def outdated_labels(people: DataFrame, labels: DataFrame, updates: DataFrame, width: int | None = None) -> DataFrame:
    """People whose code has another label now than at ``event_ts``, with both labels and the time of the last update.

    Only records from before the last update of a code that ever changed its
    label can differ.  One row for each such code decides that in a join, and the
    label at the time is looked up for the records that are left.
    """
    filed = file_labels(labels).select("code", F.col("label").alias("_filed"))
    last = updates.where(F.col("code").isNotNull()).groupBy("code").agg(
        F.max_by(F.struct("label", "update_ts"), F.struct("update_ts", "seq")).alias("_last"),
        F.min(F.struct("label")).alias("_least"), F.max(F.struct("label")).alias("_most"),
    )
    codes = last.join(filed, "code", "left")
    moved = (F.col("_least") != F.col("_most")) | ~F.col("_filed").eqNullSafe(F.col("_last.label"))
    codes = broadcast_if_small(shared(codes.where(moved).select("code", "_last", "_filed")))
    stale = people.select("seq", "id", "code", "event_ts").join(codes, "code").where(F.col("event_ts") < F.col("_last.update_ts"))
    stale = as_of_latest(stale, updates.join(codes.select("code"), "code", "left_semi"), "code", "event_ts", "update_ts", "seq", ["label"], width=width)
    old = F.when(F.col("_asof").isNotNull(), F.col("_asof.label")).otherwise(F.col("_filed"))
    return stale.where(~old.eqNullSafe(F.col("_last.label"))).select(
        "seq", "id", "code", old.alias("old_label"), F.col("_last.label").alias("new_label"), "event_ts", F.col("_last.update_ts").alias("updated_at")
    )


def relabel_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """People records to enrich again, because their code got another label since they happened."""
    people = work_people(spark, folder, "id", "code", "event_ts")
    return outdated_labels(people, code_labels(spark, folder), code_updates(spark, folder), width=_time_width(spark, folder))


def _joined(pairs: DataFrame, *extra: str) -> DataFrame:
    return pairs.select(*JOINED, *extra)


def _update_side(updates: DataFrame) -> DataFrame:
    return updates.select("code", F.col("seq").alias("update_seq"), "label", "update_ts")


def _people_side(people: DataFrame) -> DataFrame:
    return people.select("seq", "id", "name", "code", "address", "price", "event_ts")


def sliding_join(people: DataFrame, updates: DataFrame, size: str = "6 seconds", slide: str = "2 seconds") -> DataFrame:
    pairs = window_pairs(_people_side(people), _update_side(updates), "code", "event_ts", "update_ts", size, slide)
    return _joined(pairs, "window_start", "window_end")


def people_sliding_window_join(spark: SparkSession, folder: str) -> DataFrame:
    """People and label updates of the same code, once per shared 6 s window sliding by 2 s."""
    return sliding_join(work_people(spark, folder), code_updates(spark, folder))


JOIN_VIEW = "people_code_update_pairs"


def people_tumbling_join_view(spark: SparkSession, folder: str) -> DataFrame:
    """People and label updates joined in 10 s tumbling windows, registered as a view and selected in SQL."""
    pairs = window_pairs(
        _people_side(work_people(spark, folder)), _update_side(code_updates(spark, folder)),
        "code", "event_ts", "update_ts", "10 seconds",
    )
    _joined(pairs, "window_start", "window_end").createOrReplaceTempView(JOIN_VIEW)
    return spark.sql(f"SELECT * FROM {JOIN_VIEW}")


def session_join(people: DataFrame, updates: DataFrame, gap_us: int = 1_000_000, width: int | None = None) -> DataFrame:
    pairs = session_pairs(
        _people_side(people), _update_side(updates), "code", "event_ts", "update_ts", gap_us, "seq", "update_seq", width=width
    )
    return _joined(pairs, "session_start", "session_end")


def people_session_window_join(spark: SparkSession, folder: str) -> DataFrame:
    """People and label updates of the same code within shared 1 s-gap sessions."""
    return session_join(work_people(spark, folder), code_updates(spark, folder), width=_time_width(spark, folder))


def resumable_people_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Checkpointed stream enriching people from the label file; raw and enriched outputs."""
    from rillet.streaming.enrichment import run_people_enrichment

    return run_people_enrichment(spark, folder, run_folder(spark, "resumable_people_enrichment"))


CATALOG_DB = "people_archive"
CATALOG_TABLE = "work_people"


def catalog_round_trip(spark: SparkSession, people: DataFrame, location: str) -> DataFrame:
    """Save people as a managed catalog table and read it back by qualified name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {CATALOG_DB} LOCATION '{location}'")
    people.write.mode("overwrite").saveAsTable(f"spark_catalog.{CATALOG_DB}.{CATALOG_TABLE}")
    return spark.table(f"spark_catalog.{CATALOG_DB}.{CATALOG_TABLE}")


def catalog_table_query(spark: SparkSession, folder: str) -> DataFrame:
    """People records saved in the session catalog and queried back as catalog.database.table."""
    people = work_people(spark, folder).select("seq", "id", "name", "code", "address", "price", "event_ts")
    return catalog_round_trip(spark, people, run_folder(spark, "catalog_table_query"))


_P = "(SELECT DISTINCT * FROM work_people)"
_U = "(SELECT DISTINCT * FROM code_updates)"
_LAST = (
    "(SELECT code, label FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY line_no DESC) AS rk "
    "FROM code_labels WHERE NOT (code IS NULL)) WHERE rk = 1)"
)

PEOPLE_CODE_JOIN_SQL = f"""
SELECT p.seq, l.line_no, p.id, p.name, l.label, p.address, p.price FROM {_P} p JOIN code_labels l ON p.code = l.code
"""

PEOPLE_LABEL_LOOKUP_SQL = f"""
WITH d AS (SELECT code, label FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY line_no DESC) AS rk
                                    FROM code_labels WHERE NOT (code IS NULL)) WHERE rk = 1)
SELECT p.seq, p.id, p.name, CASE WHEN d.code IS NULL THEN 'x' ELSE d.label END AS label, p.address, p.price
FROM {_P} p LEFT JOIN d ON p.code = d.code
"""

PEOPLE_LABEL_SIDE_FILE_SQL = f"""
WITH l AS (SELECT code, line_no, left(regexp_replace(label, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), 1) AS c
           FROM code_labels WHERE NOT (code IS NULL)),
d AS (SELECT code, c FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY line_no DESC) AS rk
                           FROM l WHERE NOT (c IS NULL) AND c <> '') WHERE rk = 1)
SELECT p.seq, p.id, p.name, coalesce(d.c, 'x') AS label, p.address, p.price FROM {_P} p LEFT JOIN d ON p.code = d.code
"""

LABEL_SPEND_SUMMARY_SQL = f"""
SELECT label, count(*)::BIGINT AS n, count(DISTINCT id)::BIGINT AS n_people,
       sum(price::DECIMAL(38,2))::DOUBLE AS total_price, sum(price::DECIMAL(38,2))::DOUBLE / count(*) AS avg_price
FROM ({PEOPLE_LABEL_LOOKUP_SQL.replace("SELECT p.seq, p.id,", "SELECT p.seq, p.id,")}) GROUP BY label
"""

ENRICHMENT_MISS_REPORT_SQL = f"""
SELECT code, count(*)::BIGINT AS n, count(DISTINCT id)::BIGINT AS n_people,
       min(event_ts) AT TIME ZONE 'UTC' AS first_ts, max(event_ts) AT TIME ZONE 'UTC' AS last_ts
FROM {_P} p WHERE NOT EXISTS (SELECT 1 FROM code_labels l WHERE l.code = p.code) GROUP BY code
"""

PEOPLE_LATEST_LABEL_SQL = f"""
WITH m AS (SELECT p.seq, u.label, u.update_ts, row_number() OVER (PARTITION BY p.seq ORDER BY u.update_ts DESC, u.seq DESC) AS rk
           FROM {_P} p JOIN {_U} u ON u.code = p.code AND u.update_ts <= p.event_ts)
SELECT p.seq, p.id, p.name, p.code, m.label, p.address, p.price, p.event_ts AT TIME ZONE 'UTC' AS event_ts,
       m.update_ts AT TIME ZONE 'UTC' AS label_ts
FROM {_P} p LEFT JOIN (SELECT * FROM m WHERE rk = 1) m ON m.seq = p.seq
"""

CODE_LABEL_HISTORY_SQL = f"""
SELECT code, seq, label, update_ts AT TIME ZONE 'UTC' AS valid_from,
       lead(update_ts) OVER (PARTITION BY code ORDER BY update_ts, seq) AT TIME ZONE 'UTC' AS valid_to
FROM {_U}
"""

CODE_LABEL_CURRENT_SQL = f"""
WITH f AS {_LAST},
u AS (SELECT code, label, update_ts AS ts FROM (
        SELECT *, row_number() OVER (PARTITION BY code ORDER BY update_ts DESC, seq DESC) AS rk FROM {_U}) WHERE rk = 1)
SELECT coalesce(u.code, f.code) AS code, CASE WHEN u.code IS NULL THEN f.label ELSE u.label END AS label,
       CASE WHEN u.code IS NULL THEN 'file' ELSE 'update' END AS source, u.ts AT TIME ZONE 'UTC' AS updated_at
FROM f FULL OUTER JOIN u ON f.code = u.code
"""

_PAIR_COLS = "p.seq, u.seq AS update_seq, p.id, p.name, u.label, p.address, p.price"

PEOPLE_SLIDING_WINDOW_JOIN_SQL = f"""
WITH p AS (SELECT *, unnest([0, 1, 2]) AS i FROM {_P}),
pw AS (SELECT *, (epoch_us(event_ts) // 2000000) * 2000000 - i * 2000000 AS ws FROM p),
u AS (SELECT *, unnest([0, 1, 2]) AS i FROM {_U}),
uw AS (SELECT *, (epoch_us(update_ts) // 2000000) * 2000000 - i * 2000000 AS ws FROM u)
SELECT {_PAIR_COLS}, make_timestamp(p.ws) AS window_start, make_timestamp(p.ws + 6000000) AS window_end
FROM pw p JOIN uw u ON p.code = u.code AND p.ws = u.ws
"""

PEOPLE_TUMBLING_JOIN_VIEW_SQL = f"""
SELECT {_PAIR_COLS}, make_timestamp((epoch_us(p.event_ts) // 10000000) * 10000000) AS window_start,
       make_timestamp((epoch_us(p.event_ts) // 10000000) * 10000000 + 10000000) AS window_end
FROM {_P} p JOIN {_U} u ON p.code = u.code AND epoch_us(p.event_ts) // 10000000 = epoch_us(u.update_ts) // 10000000
"""

PEOPLE_SESSION_WINDOW_JOIN_SQL = f"""
WITH b AS (SELECT code, epoch_us(event_ts) AS t, 0 AS side, seq FROM {_P}
           UNION ALL SELECT code, epoch_us(update_ts), 1, seq FROM {_U}),
l AS (SELECT *, lag(t) OVER (PARTITION BY code ORDER BY t, side, seq) AS prev FROM b),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR t - prev > 1000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY code ORDER BY t, side, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM l),
g AS (SELECT code, sid, min(t) AS st, max(t) AS en FROM s GROUP BY code, sid)
SELECT {_PAIR_COLS}, make_timestamp(g.st) AS session_start, make_timestamp(g.en + 1000000) AS session_end
FROM s sp JOIN {_P} p ON sp.side = 0 AND sp.seq = p.seq
JOIN s su ON su.side = 1 AND su.code = sp.code AND su.sid = sp.sid
JOIN {_U} u ON u.seq = su.seq
JOIN g ON g.code = sp.code AND g.sid = sp.sid
"""

RESUMABLE_PEOPLE_ENRICHMENT_SQL = f"""
SELECT p.seq, p.id, p.name, d.label, p.address, p.price, p.event_ts AT TIME ZONE 'UTC' AS event_ts
FROM {_P} p LEFT JOIN {_LAST} d ON p.code = d.code
"""

CATALOG_TABLE_QUERY_SQL = f"""
SELECT seq, id, name, code, address, price, event_ts AT TIME ZONE 'UTC' AS event_ts FROM {_P}
"""

RELABEL_BACKLOG_SQL = """
WITH p AS (SELECT DISTINCT seq, id, code, event_ts FROM work_people),
u AS (SELECT DISTINCT seq AS useq, code, label, update_ts FROM code_updates),
f AS (SELECT code, label FROM code_labels QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no DESC) = 1),
n AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY code ORDER BY update_ts DESC, useq DESC) = 1),
o AS (SELECT p.seq, u.label, u.useq FROM p LEFT JOIN u ON u.code = p.code AND u.update_ts <= p.event_ts
      QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY u.update_ts DESC NULLS LAST, u.useq DESC) = 1),
b AS (SELECT p.seq, p.id, p.code, CASE WHEN o.useq IS NULL THEN f.label ELSE o.label END AS old_label,
             CASE WHEN n.useq IS NULL THEN f.label ELSE n.label END AS new_label, p.event_ts, n.update_ts AS updated_at
      FROM p JOIN o USING (seq) LEFT JOIN f ON f.code = p.code LEFT JOIN n ON n.code = p.code)
SELECT * FROM b WHERE old_label IS DISTINCT FROM new_label
"""
