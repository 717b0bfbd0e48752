"""The shared chain of derived relations: feed, readings, segments, flows.

Each loader is lazy except the segment table, which is materialised once
(it is small: one row per poll time) so it can be size-checked and broadcast.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import flows as flow_ops
from dockflow.operators import segments as seg_ops
from dockflow.operators import snapshots as snap_ops
from dockflow.sources.tables import read_feed, read_table


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, tables_dir, "station_feed")


def decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct record, decoded."""
    return snap_ops.decode_snapshots(snap_ops.distinct_records(feed(spark, tables_dir)))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings: first arrival per station and poll time."""
    return snap_ops.valid_readings(snap_ops.decode_snapshots(feed(spark, tables_dir)))


def segment_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct poll times with segment numbers, materialised."""
    times = seg_ops.poll_times(feed(spark, tables_dir))
    return seg_ops.materialize_segments(seg_ops.segment_times(times))


def segmented_readings(spark: SparkSession, tables_dir: str,
                       seg_times: DataFrame | None = None) -> DataFrame:
    seg = seg_times if seg_times is not None else segment_times(spark, tables_dir)
    return seg_ops.attach_segments(readings(spark, tables_dir), seg)


def flows(spark: SparkSession, tables_dir: str, seg_times: DataFrame | None = None) -> DataFrame:
    """The flow relation for the whole feed, computed in memory (not written)."""
    return flow_ops.flows_from_segmented(segmented_readings(spark, tables_dir, seg_times))


def flows_of(readings: DataFrame) -> DataFrame:
    """Flows over the given valid readings, which are read twice; their own poll times set the segments."""
    times = readings.select("crt_dttm").distinct()
    seg = seg_ops.materialize_segments(seg_ops.segment_times(times))
    return flow_ops.flows_from_segmented(seg_ops.attach_segments(readings, seg))


def holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "holiday_calendar")


def districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_districts")


# Reference SQL (DuckDB dialect) for the same chain, used by tests to check the
# Spark jobs independently.  Views carry the table names.  Each fragment is a
# list of CTEs that later queries extend.
RECORDS_SQL_CTES = """
records AS (
  SELECT msg_partition, msg_offset, min(msg_ts) AS msg_ts,
         min(msg_key) AS msg_key, min(msg_value) AS msg_value
  FROM station_feed GROUP BY msg_partition, msg_offset
),
texts AS (
  SELECT msg_partition, msg_offset, msg_ts, msg_key, msg_value,
         try(decode(msg_key)) AS k, try(decode(msg_value)) AS v
  FROM records
),
objs AS (
  SELECT *, CASE WHEN json_valid(k) AND json_type(k) = 'OBJECT' THEN k END AS kj,
            CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS vj
  FROM texts
),
decoded AS (
  SELECT msg_partition, msg_offset, msg_ts, msg_key, msg_value,
    json_extract_string(kj, '$.STT_ID') AS stt_id,
    json_extract_string(kj, '$.CRT_DTTM') AS crt_dttm,
    CASE WHEN regexp_full_match(json_extract_string(kj, '$.CRT_DTTM'),
                                '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(json_extract_string(kj, '$.CRT_DTTM'), '%Y-%m-%d %H:%M:%S') END AS crt_ts,
    json_extract_string(vj, '$.STT_NM') AS stt_nm,
    CASE WHEN regexp_full_match(json_extract_string(vj, '$.TOT_RACK_CNT'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(vj, '$.TOT_RACK_CNT') AS INTEGER) END AS tot_rack_cnt,
    CASE WHEN regexp_full_match(json_extract_string(vj, '$.TOT_PRK_CNT'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(vj, '$.TOT_PRK_CNT') AS INTEGER) END AS tot_prk_cnt,
    json_extract_string(vj, '$.STT_LTTD') AS stt_lttd,
    json_extract_string(vj, '$.STT_LGTD') AS stt_lgtd
  FROM objs
)"""

VALID_READINGS_SQL_CTES = RECORDS_SQL_CTES + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stt_id, crt_ts
                               ORDER BY msg_ts, msg_partition, msg_offset) AS arrival_rank
  FROM decoded WHERE stt_id IS NOT NULL AND crt_ts IS NOT NULL
),
readings AS (
  SELECT stt_id, crt_ts AS crt_dttm, stt_nm, tot_rack_cnt, tot_prk_cnt, stt_lttd, stt_lgtd,
         msg_ts, msg_partition, msg_offset
  FROM ranked WHERE arrival_rank = 1
)"""

# The same over the feed of the days that follow, as ``later_readings``.
LATER_READINGS_SQL_CTES = re.sub(r"\b(records|texts|objs|decoded|ranked|readings|station_feed)\b", r"later_\1", VALID_READINGS_SQL_CTES)

# Segments, last known counts and flows over a CTE named ``readings``.
SEGMENT_FLOWS_SQL_CTES = """
times AS (
  SELECT crt_dttm, lag(crt_dttm) OVER (ORDER BY crt_dttm) AS prev_time
  FROM (SELECT DISTINCT crt_dttm FROM readings)
),
seg_times AS (
  SELECT crt_dttm, prev_time,
         prev_time IS NULL OR epoch(crt_dttm) - epoch(prev_time) > 600 AS is_seed,
         CAST(sum(CASE WHEN prev_time IS NULL OR epoch(crt_dttm) - epoch(prev_time) > 600
                       THEN 1 ELSE 0 END) OVER (ORDER BY crt_dttm) AS INTEGER) AS segment_no
  FROM times
),
seg_readings AS (
  SELECT r.*, s.segment_no, s.is_seed FROM readings r JOIN seg_times s USING (crt_dttm)
),
known AS (
  SELECT *, last_value(tot_prk_cnt IGNORE NULLS) OVER (
      PARTITION BY stt_id, segment_no ORDER BY crt_dttm
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_prk_cnt
  FROM seg_readings
),
flows AS (
  SELECT stt_id, stt_nm,
         CAST(greatest(coalesce(prev_prk_cnt - tot_prk_cnt, 0), 0) AS INTEGER) AS rent_cnt,
         CAST(greatest(-coalesce(prev_prk_cnt - tot_prk_cnt, 0), 0) AS INTEGER) AS return_cnt,
         tot_prk_cnt AS lst_prk_cnt, stt_lttd, stt_lgtd, crt_dttm,
         strftime(crt_dttm, '%Y%m%d') AS ymd, strftime(crt_dttm, '%H') AS hh
  FROM known WHERE NOT is_seed
)"""


READINGS_SQL_CTES = VALID_READINGS_SQL_CTES + ",\n" + SEGMENT_FLOWS_SQL_CTES

FLOWS_SQL = "WITH " + READINGS_SQL_CTES + "\nSELECT * FROM flows"

# Reference SQL: flows labelled with their day type.
TYPED_FLOWS_SQL_CTES = READINGS_SQL_CTES + """,
typed AS (
  SELECT f.*, CASE WHEN isodow(try_strptime(f.ymd, '%Y%m%d')) >= 6 OR h.holiday_ymd IS NOT NULL
                   THEN 'HOLIDAY_OR_WEEKEND' ELSE 'WEEKDAY' END AS day_type
  FROM flows f LEFT JOIN (SELECT DISTINCT holiday_ymd FROM holiday_calendar) h ON f.ymd = h.holiday_ymd
),
stats AS (
  SELECT stt_id, hh, day_type, CAST(coalesce(sum(lst_prk_cnt), 0) AS BIGINT) AS sum_prk_cnt,
         count(lst_prk_cnt) AS total_data_cnt
  FROM typed GROUP BY stt_id, hh, day_type
)"""


def on_time_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows over the valid readings that are not late, as a stream produces them.

    A stream must set aside a reading that arrives after a same-or-newer
    reading of its station; this is the batch equivalent, with segments taken
    over the remaining readings.
    """
    return flows_of(snap_ops.drop_late(readings(spark, tables_dir)))


# The same views over the readings that are not late.
ON_TIME_READINGS_SQL = "WITH " + VALID_READINGS_SQL_CTES.replace("readings AS (", "all_readings AS (") + """,
readings AS (
  SELECT * EXCLUDE (newest_before) FROM (
    SELECT *, max(crt_dttm) OVER (PARTITION BY stt_id ORDER BY msg_ts, msg_partition, msg_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM all_readings)
  WHERE newest_before IS NULL OR newest_before < crt_dttm
),
""" + SEGMENT_FLOWS_SQL_CTES

ON_TIME_FLOWS_SQL = ON_TIME_READINGS_SQL + "\nSELECT * FROM flows"
