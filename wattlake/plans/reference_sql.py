"""Reference SQL (DuckDB) for the batch jobs and reports.

Each statement runs over the raw tables registered as views under their own
names (telemetry_log, event_log, metadata_log, placements, sites) and states,
independently of the Spark code, what the matching job returns.  Tests run
both and compare.  Jobs whose keys are open hash values (energy_id,
telemetry_id) are compared in tests without those columns and have no
statement here.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2026-03-28 12:00:00'"
EVENT_TIME_PATTERN = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?"
NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')"


def _text(field: str) -> str:
    path = f"'$.{field}'"
    return (f"CASE WHEN ok AND json_type(s, {path}) = 'VARCHAR' THEN json_extract_string(s, {path}) "
            f"WHEN ok AND json_type(s, {path}) IN {NUMBER_TYPES} THEN json_extract_string(s, {path}) "
            f"END AS \"{field}\"")


def _number(field: str) -> str:
    path = f"'$.{field}'"
    return (f"CASE WHEN ok AND json_type(s, {path}) IN {NUMBER_TYPES} "
            f"THEN CAST(json_extract(s, {path}) AS DOUBLE) END AS \"{field}\"")


def _log(name: str, alias: str) -> str:
    """One row per message, its body as text when UTF-8 and a JSON object."""
    return f"""
{alias}_msg AS (
  SELECT topic_partition, topic_offset, any_value(arrival_ts) AS arrival_ts, any_value(value) AS value
  FROM {name} GROUP BY topic_partition, topic_offset),
{alias}_txt AS (SELECT *, try(decode(value)) AS s FROM {alias}_msg),
{alias}_ok AS (
  SELECT *, coalesce(s IS NOT NULL AND json_valid(s), false) AS parsed FROM {alias}_txt),
{alias}_obj AS (
  SELECT * EXCLUDE (s, parsed), ok, CASE WHEN ok THEN s ELSE '{{}}' END AS s
  FROM (SELECT *, parsed AND json_type(CASE WHEN parsed THEN s ELSE '[]' END) = 'OBJECT' AS ok
        FROM {alias}_ok))"""


def _event_time(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{EVENT_TIME_PATTERN}') THEN "
            f"try_cast(CASE WHEN regexp_matches({col}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {col} "
            f"ELSE {col} || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END")


def _round2(col: str) -> str:
    return (f"CASE WHEN isnan({col}) OR isinf({col}) THEN {col} "
            f"ELSE CAST(round(CAST({col} AS DECIMAL(28,8)), 2) AS DOUBLE) END")


def _kw(col: str) -> str:
    return (f"CASE WHEN isnan({col}) OR isinf({col}) THEN {col} / 1000 "
            f"ELSE CAST(round(CAST({col} AS DECIMAL(28,8)) * 0.001, 2) AS DOUBLE) END")


def _sum(col: str) -> str:
    return (f"CASE WHEN count(*) FILTER (WHERE isnan({col}) OR isinf({col})) > 0 THEN sum({col}) "
            f"ELSE CAST(sum(TRY_CAST({col} AS DECIMAL(30,2))) AS DOUBLE) END")


def _mean(col: str) -> str:
    return (f"CASE WHEN count(*) FILTER (WHERE isnan({col}) OR isinf({col})) > 0 THEN avg({col}) "
            f"ELSE CAST(sum(TRY_CAST({col} AS DECIMAL(30,2))) AS DOUBLE) / NULLIF(count({col}), 0) END")


TELEMETRY_TEXT = ["timestamp", "site_id", "building_id", "asset_id", "sensor_id"]
TELEMETRY_NUMBERS = ["temperature", "humidity", "pressure", "vibration", "power_consumption"]

BRONZE_CTES = _log("telemetry_log", "t") + f""",
bronze AS (
  SELECT topic_partition, topic_offset,
    {', '.join(_text(f) for f in TELEMETRY_TEXT)},
    {', '.join(_number(f) for f in TELEMETRY_NUMBERS)},
    {_text('operating_mode')},
    arrival_ts AT TIME ZONE 'UTC' AS ingestion_timestamp,
    s, value, arrival_ts
  FROM t_obj),
bronze_v AS (
  SELECT *, ("timestamp" IS NOT NULL AND site_id IS NOT NULL AND asset_id IS NOT NULL) AS is_valid
  FROM bronze)"""

SILVER_CTES = BRONZE_CTES + f""",
silver_t AS (SELECT *, {_event_time('"timestamp"')} AS event_time FROM bronze_v WHERE is_valid),
silver AS (
  SELECT *, strftime(event_time, '%Y-%m-%d') AS date, strftime(event_time, '%H') AS hour_text,
    {_round2('temperature')} AS temperature_c, {_round2('humidity')} AS humidity_pct,
    {_round2('pressure')} AS pressure_hpa, {_round2('vibration')} AS vibration_mm,
    {_kw('power_consumption')} AS power_kw
  FROM silver_t)"""

GOLD_CTES = SILVER_CTES + f""",
hourly AS (
  SELECT date, CAST(hour(event_time) AS INTEGER) AS hour, site_id, building_id, asset_id,
    {_sum('power_kw')} AS total_energy_kwh, {_mean('power_kw')} AS avg_power_kw
  FROM silver GROUP BY ALL),
daily AS (
  SELECT date, site_id, building_id, asset_id, CAST(count(*) AS BIGINT) AS reading_count
  FROM silver GROUP BY ALL),
environment AS (
  SELECT date, CAST(hour(event_time) AS INTEGER) AS hour, site_id,
    {_mean('temperature_c')} AS avg_temp_c, {_mean('humidity_pct')} AS avg_humidity_pct,
    {_mean('pressure_hpa')} AS avg_pressure_hpa
  FROM silver GROUP BY ALL)"""

EVENT_TEXT = ["event_id", "timestamp", "asset_id", "event_type", "severity", "message"]
META_TEXT = ["asset_id", "asset_name", "asset_type", "manufacturer", "installation_date",
             "site_id"]

STAR_CTES = GOLD_CTES + "," + _log("event_log", "e") + "," + _log("metadata_log", "m") + f""",
fact_telemetry AS (
  SELECT topic_partition, topic_offset,
    CAST(strftime(event_time, '%Y%m%d%H%M') AS BIGINT) AS time_id, site_id, building_id, asset_id,
    TRY_CAST(temperature AS DECIMAL(5,2)) AS temperature, TRY_CAST(humidity AS DECIMAL(5,2)) AS humidity,
    TRY_CAST(pressure AS DECIMAL(6,2)) AS pressure, TRY_CAST(vibration AS DECIMAL(5,2)) AS vibration,
    TRY_CAST(power_consumption AS DECIMAL(10,2)) AS power_consumption, operating_mode,
    ingestion_timestamp
  FROM silver WHERE event_time IS NOT NULL),
fact_energy AS (
  SELECT (CAST(replace(date, '-', '') AS BIGINT) * 100 + hour) * 100 AS time_id,
    site_id, building_id, asset_id, TRY_CAST(total_energy_kwh AS DECIMAL(10,2)) AS energy_kwh,
    {AS_OF} AS updated_at
  FROM hourly WHERE date IS NOT NULL),
events AS (
  SELECT topic_partition, topic_offset, arrival_ts, {', '.join(_text(f) for f in EVENT_TEXT)}
  FROM e_obj),
first_events AS (
  SELECT * FROM events WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id
                             ORDER BY arrival_ts, topic_partition, topic_offset) = 1),
fact_event_t AS (SELECT *, {_event_time('"timestamp"')} AS event_time FROM first_events),
fact_event AS (
  SELECT event_id, CAST(strftime(event_time, '%Y%m%d%H%M') AS BIGINT) AS time_id, asset_id,
    event_type, severity, message, arrival_ts AT TIME ZONE 'UTC' AS ingestion_timestamp, event_time
  FROM fact_event_t),
times AS (
  SELECT event_time AS t FROM silver WHERE event_time IS NOT NULL
  UNION ALL SELECT event_time FROM fact_event WHERE event_time IS NOT NULL),
minutes AS (
  SELECT DISTINCT date_trunc('minute', t) AS m FROM times
  UNION SELECT DISTINCT date_trunc('hour', t) FROM times),
dim_time AS (
  SELECT CAST(strftime(m, '%Y%m%d%H%M') AS BIGINT) AS time_id, CAST(m AS DATE) AS date,
    CAST(hour(m) AS INTEGER) AS hour, CAST(minute(m) AS INTEGER) AS minute
  FROM minutes),
meta AS (
  SELECT topic_partition, topic_offset, arrival_ts, {', '.join(_text(f) for f in META_TEXT)}
  FROM m_obj),
newest_meta AS (
  SELECT * FROM meta WHERE asset_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY asset_id
                             ORDER BY arrival_ts DESC, topic_partition DESC, topic_offset DESC) = 1),
placed AS (
  SELECT asset_id, min(building_id) AS building_id FROM placements
  WHERE asset_id IS NOT NULL GROUP BY asset_id),
dim_asset AS (
  SELECT n.asset_id, p.building_id, n.asset_name, n.asset_type, n.manufacturer,
    CASE WHEN regexp_full_match(n.installation_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
         THEN try_cast(n.installation_date AS DATE) END AS installation_date,
    {AS_OF} AS created_at
  FROM newest_meta n LEFT JOIN placed p USING (asset_id)),
dim_building AS (
  SELECT building_id, min(site_id) AS site_id, 'Building ' || building_id AS building_name,
    CAST(NULL AS INTEGER) AS floors, {AS_OF} AS created_at
  FROM placements WHERE building_id IS NOT NULL GROUP BY building_id),
dim_site AS (
  SELECT ids.site_id, s.site_name, s.region, {AS_OF} AS created_at
  FROM (SELECT site_id FROM placements UNION SELECT site_id FROM sites) ids
  LEFT JOIN sites s USING (site_id)
  WHERE ids.site_id IS NOT NULL),
site_assets AS (
  SELECT DISTINCT site_id, asset_id FROM fact_energy
  WHERE site_id IS NOT NULL AND asset_id IS NOT NULL),
daily_site AS (
  SELECT f.site_id, d.date, CAST(sum(f.energy_kwh) AS DECIMAL(20,2)) AS total
  FROM fact_energy f JOIN dim_time d USING (time_id) GROUP BY ALL)"""


def _q(ctes: str, body: str) -> str:
    """A statement over ``ctes``; a body starting with a comma adds CTEs first."""
    return f"WITH {ctes.strip()}\n{body.strip()}"


BRONZE_COLUMNS_SQL = ('"timestamp", site_id, building_id, asset_id, sensor_id, temperature, '
                      'humidity, pressure, vibration, power_consumption, operating_mode, '
                      'ingestion_timestamp, is_valid')
SILVER_COLUMNS_SQL = (BRONZE_COLUMNS_SQL + ', event_time, date, hour_text AS hour, temperature_c, '
                      'humidity_pct, pressure_hpa, vibration_mm, power_kw')

BRONZE_SQL = _q(BRONZE_CTES, f"SELECT {BRONZE_COLUMNS_SQL} FROM bronze_v")
SILVER_SQL = _q(SILVER_CTES, f"SELECT {SILVER_COLUMNS_SQL} FROM silver")
BRONZE_REJECTS_SQL = _q(BRONZE_CTES, """
SELECT topic_partition, topic_offset, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts, value,
  concat_ws(',', CASE WHEN "timestamp" IS NULL THEN 'timestamp' END,
                 CASE WHEN site_id IS NULL THEN 'site_id' END,
                 CASE WHEN asset_id IS NULL THEN 'asset_id' END) AS missing
FROM bronze_v WHERE NOT is_valid""")
HOURLY_ENERGY_SQL = _q(GOLD_CTES, f"SELECT *, {AS_OF} AS updated_at FROM hourly")
HOURLY_ENERGY_VALUES_SQL = _q(GOLD_CTES, "SELECT * FROM hourly")
DAILY_UTILIZATION_SQL = _q(GOLD_CTES, f"SELECT *, {AS_OF} AS updated_at FROM daily")
DAILY_UTILIZATION_VALUES_SQL = _q(GOLD_CTES, "SELECT * FROM daily")
AVG_ENVIRONMENT_SQL = _q(GOLD_CTES, f"SELECT *, {AS_OF} AS updated_at FROM environment")
AVG_ENVIRONMENT_VALUES_SQL = _q(GOLD_CTES, "SELECT * FROM environment")

FACT_EVENT_SQL = _q(STAR_CTES, """
SELECT event_id, time_id, asset_id, event_type, severity, message, ingestion_timestamp
FROM fact_event""")
DIM_TIME_SQL = _q(STAR_CTES, "SELECT * FROM dim_time")
DIM_ASSET_SQL = _q(STAR_CTES, "SELECT * FROM dim_asset")
DIM_BUILDING_SQL = _q(STAR_CTES, "SELECT * FROM dim_building")
DIM_SITE_SQL = _q(STAR_CTES, "SELECT * FROM dim_site")

TOP_ASSETS_BY_ENERGY_SQL = _q(STAR_CTES, """
SELECT asset_id, CAST(sum(energy_kwh) AS DECIMAL(20,2)) AS total_energy FROM fact_energy
GROUP BY asset_id ORDER BY total_energy DESC NULLS LAST, asset_id ASC NULLS LAST LIMIT 10""")
SITE_AVG_DAILY_ENERGY_SQL = _q(STAR_CTES, """
SELECT site_id, CAST(sum(total) AS DOUBLE) / NULLIF(count(total), 0) AS avg_daily_energy
FROM daily_site GROUP BY site_id""")
FREQUENT_FAULT_ASSETS_SQL = _q(STAR_CTES, f"""
SELECT asset_id, CAST(count(*) AS BIGINT) AS fault_count FROM fact_event
WHERE event_type = 'Fault' AND ingestion_timestamp >= {AS_OF} - INTERVAL 30 DAY
GROUP BY asset_id HAVING count(*) > 10""")
SILENT_ASSETS_SQL = _q(STAR_CTES, f"""
SELECT DISTINCT asset_id FROM dim_asset d
WHERE NOT EXISTS (SELECT 1 FROM fact_telemetry f WHERE f.asset_id = d.asset_id
                  AND f.ingestion_timestamp >= {AS_OF} - INTERVAL 24 HOUR)""")
SILENT_ASSETS_BY_SITE_SQL = _q(STAR_CTES, f"""
, silent AS (
  SELECT DISTINCT asset_id FROM dim_asset d
  WHERE NOT EXISTS (SELECT 1 FROM fact_telemetry f WHERE f.asset_id = d.asset_id
                    AND f.ingestion_timestamp >= {AS_OF} - INTERVAL 24 HOUR)),
placed_at AS (
  SELECT asset_id, min({{'b': building_id, 's': site_id}}) AS p FROM placements
  WHERE asset_id IS NOT NULL GROUP BY asset_id)
SELECT s.asset_id, p.p.b AS building_id, p.p.s AS site_id
FROM silent s LEFT JOIN placed_at p USING (asset_id)""")
BUILDING_HOURLY_UTILIZATION_SQL = _q(STAR_CTES, """
SELECT building_id, date_trunc('hour', ingestion_timestamp) AS hour,
  CAST(count(*) AS BIGINT) AS reading_count
FROM fact_telemetry GROUP BY ALL ORDER BY building_id NULLS LAST, hour NULLS LAST""")
SITE_ENERGY_SPIKES_SQL = _q(STAR_CTES, """
, prev AS (
  SELECT site_id, date, total,
    lag(total) OVER (PARTITION BY site_id ORDER BY date) AS prev_total
  FROM daily_site)
SELECT site_id, date, total, prev_total,
  CAST(total - prev_total AS DOUBLE) / CAST(prev_total AS DOUBLE) * 100 AS pct_increase
FROM prev
WHERE prev_total IS NOT NULL AND prev_total <> 0 AND total IS NOT NULL
  AND (total - prev_total) / prev_total > 0.2
ORDER BY site_id NULLS LAST, date""")
SITE_DAILY_ENERGY_SQL = _q(STAR_CTES, """
SELECT d.date, CAST(sum(f.energy_kwh) AS DECIMAL(20,2)) AS total_energy
FROM fact_energy f JOIN dim_time d USING (time_id) WHERE f.site_id = 'site-001'
GROUP BY d.date ORDER BY d.date DESC""")
SITE_DAILY_ENERGY_ALL_SITES_SQL = _q(STAR_CTES, """
SELECT site_id, date, total AS total_energy FROM daily_site ORDER BY site_id NULLS LAST, date""")
ASSET_LATEST_READING_ALL_SQL = _q(STAR_CTES, """
SELECT asset_id, temperature, humidity, vibration, power_consumption, operating_mode,
  ingestion_timestamp
FROM fact_telemetry WHERE asset_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY ingestion_timestamp DESC) = 1""")
ASSET_HEALTH_SQL = _q(STAR_CTES, """
SELECT temperature, humidity, vibration, power_consumption, operating_mode, ingestion_timestamp
FROM fact_telemetry WHERE asset_id = 'asset-0000001'
ORDER BY ingestion_timestamp DESC LIMIT 1""")
SITE_ASSETS_SQL = _q(STAR_CTES, """
SELECT a.asset_id, a.asset_name, a.asset_type, a.building_id
FROM dim_asset a JOIN dim_building b ON a.building_id = b.building_id
WHERE b.site_id = 'site-001'""")
SITE_ASSETS_ALL_SQL = _q(STAR_CTES, """
SELECT b.site_id, a.asset_id, a.asset_name, a.asset_type, a.building_id
FROM dim_asset a JOIN dim_building b ON a.building_id = b.building_id""")
SITE_TOTAL_ENERGY_SQL = _q(STAR_CTES, """
SELECT CAST(sum(energy_kwh) AS DECIMAL(20,2)) AS total FROM fact_energy
WHERE site_id = 'site-001'""")
SITE_ACTIVE_ASSETS_SQL = _q(STAR_CTES, """
SELECT CAST(count(DISTINCT asset_id) AS BIGINT) AS count FROM fact_energy
WHERE site_id = 'site-001'""")
SITE_HIGH_SEVERITY_COUNT_SQL = _q(STAR_CTES, """
SELECT CAST(count(*) AS BIGINT) AS faults FROM fact_event
WHERE severity = 'High'
  AND asset_id IN (SELECT asset_id FROM site_assets WHERE site_id = 'site-001')""")
SITE_EVENT_DISTRIBUTION_SQL = _q(STAR_CTES, """
SELECT event_type, severity, CAST(count(*) AS BIGINT) AS count FROM fact_event
WHERE asset_id IN (SELECT asset_id FROM site_assets WHERE site_id = 'site-001')
GROUP BY ALL""")
SITE_EVENT_DISTRIBUTION_ALL_SITES_SQL = _q(STAR_CTES, """
SELECT s.site_id, e.event_type, e.severity, CAST(count(*) AS BIGINT) AS count
FROM site_assets s JOIN fact_event e ON e.asset_id = s.asset_id
GROUP BY ALL""")
SITE_ENERGY_OVERVIEW_SQL = _q(STAR_CTES, """
SELECT f.site_id, CAST(sum(f.energy_kwh) AS DECIMAL(20,2)) AS total_energy,
  CAST(count(DISTINCT f.asset_id) AS BIGINT) AS active_assets,
  CAST((SELECT count(*) FROM fact_event e
        WHERE e.severity = 'High'
          AND e.asset_id IN (SELECT asset_id FROM site_assets s WHERE s.site_id = f.site_id))
       AS BIGINT) AS high_severity_events
FROM fact_energy f WHERE f.site_id IS NOT NULL GROUP BY f.site_id""")
SITE_ACTIVE_ASSETS_EXACT_SQL = _q(STAR_CTES, """
SELECT site_id, CAST(count(DISTINCT asset_id) AS BIGINT) AS approx_active_assets
FROM fact_energy WHERE site_id IS NOT NULL GROUP BY site_id""")

SITE_HOURLY_LOAD_PROFILE_SQL = _q(STAR_CTES, """
, clock_hours AS (
  SELECT f.site_id, d.date, d.hour, CAST(sum(f.energy_kwh) AS DECIMAL(20,2)) AS total
  FROM fact_energy f JOIN dim_time d USING (time_id) GROUP BY ALL)
SELECT site_id, hour, CAST(sum(total) AS DOUBLE) / NULLIF(count(total), 0) AS avg_hourly_energy,
  CAST(count(*) AS BIGINT) AS days
FROM clock_hours GROUP BY ALL ORDER BY site_id NULLS LAST, hour""")

ASSET_REPORTING_GAPS_SQL = _q(STAR_CTES, """
, ordered AS (
  SELECT asset_id, lag(ingestion_timestamp) OVER (PARTITION BY asset_id
                                                   ORDER BY ingestion_timestamp) AS gap_start,
    ingestion_timestamp AS gap_end
  FROM fact_telemetry WHERE asset_id IS NOT NULL AND ingestion_timestamp IS NOT NULL)
SELECT asset_id, gap_start, gap_end,
  CAST(epoch_us(gap_end) - epoch_us(gap_start) AS DOUBLE) / 3600000000 AS gap_hours
FROM ordered WHERE epoch_us(gap_end) - epoch_us(gap_start) > 6 * 3600000000""")

FAULT_READING_CONTEXT_SQL = _q(STAR_CTES, """
, faults AS (SELECT * FROM fact_event WHERE event_type = 'Fault' AND asset_id IS NOT NULL)
SELECT e.event_id, e.asset_id, e.ingestion_timestamp AS event_ingested,
  r.ingestion_timestamp AS reading_ingested, r.temperature, r.humidity, r.vibration,
  r.power_consumption, r.operating_mode
FROM faults e ASOF LEFT JOIN fact_telemetry r
  ON e.asset_id = r.asset_id AND e.ingestion_timestamp >= r.ingestion_timestamp""")

SITE_ENERGY_BY_ASSET_TYPE_SQL = _q(STAR_CTES, """
, per_asset AS (
  SELECT site_id, asset_id, sum(energy_kwh) AS energy FROM fact_energy
  WHERE asset_id IS NOT NULL GROUP BY ALL)
SELECT p.site_id, a.asset_type, CAST(sum(p.energy) AS DECIMAL(20,2)) AS total_energy,
  CAST(count(*) AS BIGINT) AS assets
FROM per_asset p LEFT JOIN dim_asset a USING (asset_id)
GROUP BY ALL ORDER BY p.site_id NULLS LAST, a.asset_type NULLS LAST""")

METERED_ENERGY_HOURLY_SQL = _q(SILVER_CTES, """,
points AS (
  SELECT asset_id, event_time AS t, avg(power_consumption) AS watts
  FROM silver WHERE event_time IS NOT NULL AND isfinite(power_consumption) GROUP BY ALL),
held AS (
  SELECT *, lead(t) OVER (PARTITION BY asset_id ORDER BY t) AS u FROM points),
cut AS (
  SELECT *, unnest(generate_series(date_trunc('hour', t), u, INTERVAL 1 HOUR)) AS hour
  FROM held WHERE u - t <= INTERVAL 6 HOUR),
spans AS (
  SELECT asset_id, hour, watts, epoch_us(least(u, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(t, hour)) AS us
  FROM cut)
SELECT asset_id, hour, CAST(sum(us) / 1e6 AS DECIMAL(10,6)) AS covered_seconds,
  sum(watts * us) / 3.6e12 AS energy_kwh
FROM spans WHERE us > 0 GROUP BY ALL""")
ASSET_RELIABILITY_SQL = _q(SILVER_CTES, """,
states AS (
  SELECT asset_id, event_time AS t, bool_or(operating_mode = 'Fault') AS down
  FROM silver WHERE event_time IS NOT NULL AND operating_mode IS NOT NULL GROUP BY ALL),
steps AS (
  SELECT *, coalesce(epoch_us(lead(t) OVER w) - epoch_us(t), 0) AS us, lag(down) OVER w AS was
  FROM states WINDOW w AS (PARTITION BY asset_id ORDER BY t)),
totals AS (
  SELECT asset_id, count(*) FILTER (down AND NOT coalesce(was, false)) AS failures,
    CAST(coalesce(sum(us) FILTER (down), 0) AS BIGINT) AS d,
    CAST(coalesce(sum(us) FILTER (NOT down), 0) AS BIGINT) AS u
  FROM steps GROUP BY asset_id)
SELECT asset_id, failures, CAST(CAST(d AS DECIMAL(20,0)) / 1000000 AS DECIMAL(20,6)) AS downtime_seconds,
  CAST(CAST(u AS DECIMAL(20,0)) / 1000000 AS DECIMAL(20,6)) AS uptime_seconds,
  d / 3.6e9 / nullif(failures, 0) AS mean_repair_hours, u / 3.6e9 / nullif(failures, 0) AS mean_hours_between_failures,
  u / nullif(u + d, 0) AS availability
FROM totals""")
DIM_ASSET_HISTORY_SQL = _q(STAR_CTES, """,
messages AS (
  SELECT asset_id, arrival_ts AT TIME ZONE 'UTC' AS t, asset_name, asset_type, manufacturer,
    CASE WHEN regexp_full_match(installation_date, '\\d{4}-\\d{2}-\\d{2}')
         THEN try_cast(installation_date AS DATE) END AS installation_date
  FROM meta WHERE asset_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY asset_id, arrival_ts ORDER BY topic_partition DESC, topic_offset DESC) = 1),
changes AS (
  SELECT * FROM messages
  WINDOW w AS (PARTITION BY asset_id ORDER BY t)
  QUALIFY row_number() OVER w = 1 OR row(asset_name, asset_type, manufacturer, installation_date)
    IS DISTINCT FROM lag(row(asset_name, asset_type, manufacturer, installation_date)) OVER w)
SELECT asset_id, CAST(row_number() OVER w AS INTEGER) AS version, asset_name, asset_type, manufacturer,
  installation_date, t AS valid_from, lead(t) OVER w AS valid_to, lead(t) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY asset_id ORDER BY t)""")
ASSET_REGISTER_RECONCILIATION_SQL = _q(STAR_CTES, """,
registered AS (SELECT DISTINCT asset_id, lower(trim(asset_id, ' ')) AS folded FROM placements WHERE asset_id IS NOT NULL),
ids AS (
  SELECT asset_id FROM registered UNION SELECT asset_id FROM dim_asset
  UNION SELECT asset_id FROM fact_telemetry UNION SELECT asset_id FROM fact_event),
traced AS (
  SELECT i.asset_id, i.asset_id IN (SELECT asset_id FROM registered) AS is_placed,
    CASE WHEN i.asset_id IN (SELECT asset_id FROM registered) THEN i.asset_id
         WHEN count(r.asset_id) = 1 THEN min(r.asset_id) END AS registered_id
  FROM ids i LEFT JOIN registered r ON lower(trim(i.asset_id, ' ')) = r.folded
  WHERE i.asset_id IS NOT NULL GROUP BY i.asset_id)
SELECT asset_id, is_placed, asset_id IN (SELECT asset_id FROM dim_asset) AS is_described,
  (SELECT count(*) FROM fact_telemetry f WHERE f.asset_id = t.asset_id) AS readings,
  (SELECT count(*) FROM fact_event e WHERE e.asset_id = t.asset_id) AS events, registered_id,
  (SELECT count(*) FROM fact_telemetry f WHERE f.asset_id = t.asset_id AND t.registered_id IS NOT NULL
     AND f.site_id IS NOT NULL AND f.building_id IS NOT NULL AND NOT EXISTS (
       SELECT 1 FROM placements p WHERE p.asset_id = t.registered_id AND p.site_id = f.site_id
         AND p.building_id = f.building_id)) AS misplaced_readings
FROM traced t""")

LAKEHOUSE_SIZES_SQL = _q(STAR_CTES, " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {view}" for name, view in {
        "bronze": "bronze_v", "silver": "silver", "hourly_energy": "hourly", "daily_utilization": "daily",
        "avg_environment": "environment", "dim_site": "dim_site", "dim_building": "dim_building",
        "dim_asset": "dim_asset", "dim_time": "dim_time", "fact_telemetry": "fact_telemetry",
        "fact_energy": "fact_energy", "fact_event": "fact_event"}.items()))
TOPIC_DELIVERY_AUDIT_SQL = "WITH records AS (" + " UNION ALL ".join(
    f"SELECT '{topic}' AS topic, * FROM {topic}" for topic in ("telemetry_log", "event_log", "metadata_log")) + """),
messages AS (
  SELECT topic, topic_partition, topic_offset, count(*) AS records, any_value(arrival_ts) AS t, any_value(value) AS value
  FROM records GROUP BY ALL),
marked AS (
  SELECT *, octet_length(value) > 0 AND row_number() OVER (
    PARTITION BY topic, value ORDER BY t, topic_partition, topic_offset) > 1 AS resent
  FROM messages)
SELECT topic, topic_partition, min(topic_offset), max(topic_offset), count(*),
  max(topic_offset) - min(topic_offset) + 1 - count(*), CAST(sum(records) - count(*) AS BIGINT), count(*) FILTER (resent)
FROM marked GROUP BY topic, topic_partition"""
MESSAGE_FIELD_PROFILE_SQL = _q(STAR_CTES, ", found AS (" + " UNION ALL ".join(f"""
  SELECT '{topic}' AS topic, arrival_ts AT TIME ZONE 'UTC' AS t, ok, s, unnest(CASE WHEN ok THEN json_keys(s) ELSE [NULL] END) AS field,
    {known} AS known FROM {view}""" for topic, view, known in (
        ("telemetry_log", "t_obj", TELEMETRY_TEXT + TELEMETRY_NUMBERS + ["operating_mode"]),
        ("event_log", "e_obj", EVENT_TEXT), ("metadata_log", "m_obj", META_TEXT))) + """),
typed AS (
  SELECT *, CASE WHEN ok THEN json_type(json_extract(s, '$."' || field || '"')) END AS kind FROM found)
SELECT topic, field, CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE CASE WHEN ok THEN 'number' END END AS json_type,
  count(*) AS messages, min(t), max(t), list_contains(any_value(known), field) AS is_known
FROM typed GROUP BY topic, field, 3, ok""")
BUILDING_INCIDENTS_SQL = _q(STAR_CTES, """,
placed_events AS (
  SELECT p.building_id, e.* FROM fact_event e
  JOIN (SELECT DISTINCT building_id, asset_id FROM placements) p USING (asset_id) WHERE e.event_time IS NOT NULL),
started AS (
  SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE, true) AS starts
  FROM placed_events WINDOW w AS (PARTITION BY building_id ORDER BY event_time, event_id)),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY building_id ORDER BY event_time, event_id) AS incident FROM started)
SELECT building_id, min(event_time), max(event_time), count(*), count(DISTINCT asset_id),
  first(asset_id ORDER BY event_time, event_id),
  CASE max(CASE severity WHEN 'High' THEN 3 WHEN 'Medium' THEN 2 WHEN 'Low' THEN 1 END)
    WHEN 3 THEN 'High' WHEN 2 THEN 'Medium' WHEN 1 THEN 'Low' END
FROM numbered GROUP BY building_id, incident""")
ASSET_FAULT_RATE_BY_MODE_SQL = _q(STAR_CTES, f""",
moments AS (
  SELECT asset_id, ingestion_timestamp AS t, min(operating_mode) AS mode FROM fact_telemetry GROUP BY ALL),
counted AS (
  SELECT asset_id, ingestion_timestamp AS t FROM fact_event
  WHERE event_type = 'Fault' AND asset_id IS NOT NULL AND ingestion_timestamp >= {AS_OF} - INTERVAL 30 DAY),
both_counts AS (
  SELECT c.asset_id, m.mode, 0 AS readings, 1 AS faults
  FROM counted c ASOF LEFT JOIN moments m ON c.asset_id = m.asset_id AND c.t >= m.t
  UNION ALL SELECT asset_id, operating_mode, 1, 0 FROM fact_telemetry
  WHERE asset_id IS NOT NULL AND ingestion_timestamp >= {AS_OF} - INTERVAL 30 DAY),
counts AS (
  SELECT asset_id, mode, CAST(sum(readings) AS BIGINT) AS readings, CAST(sum(faults) AS BIGINT) AS faults
  FROM both_counts GROUP BY ALL)
SELECT asset_id, mode, readings, faults, 1000.0 * faults / nullif(readings, 0),
  1000.0 * sum(faults) OVER (PARTITION BY mode) / nullif(sum(readings) OVER (PARTITION BY mode), 0)
FROM counts""")

QUALITY_SQL = _q(BRONZE_CTES, """
, counts AS (
  SELECT CAST(count(*) AS BIGINT) AS n,
    count(*) FILTER (WHERE "timestamp" IS NULL) AS m0,
    count(*) FILTER (WHERE site_id IS NULL) AS m1,
    count(*) FILTER (WHERE asset_id IS NULL) AS m2,
    count(*) FILTER (WHERE temperature IS NULL OR isnan(temperature)) AS m3,
    count(*) FILTER (WHERE NOT (temperature IS NULL OR isnan(temperature))
                     AND NOT temperature BETWEEN -10 AND 50) AS u3,
    count(*) FILTER (WHERE humidity IS NULL OR isnan(humidity)) AS m4,
    count(*) FILTER (WHERE NOT (humidity IS NULL OR isnan(humidity))
                     AND NOT humidity BETWEEN 0 AND 100) AS u4,
    count(*) FILTER (WHERE power_consumption IS NULL OR isnan(power_consumption)) AS m5,
    count(*) FILTER (WHERE NOT (power_consumption IS NULL OR isnan(power_consumption))
                     AND NOT power_consumption BETWEEN 0 AND 1000) AS u5,
    count(*) FILTER (WHERE operating_mode IS NULL) AS m6,
    count(*) FILTER (WHERE operating_mode IS NOT NULL
                     AND operating_mode NOT IN ('Normal', 'Idle', 'Maintenance', 'Fault')) AS u6
  FROM bronze_v),
rules AS (
  SELECT 'not_null' AS rule, 'timestamp' AS "column", n, m0 AS m, m0 AS u FROM counts
  UNION ALL SELECT 'not_null', 'site_id', n, m1, m1 FROM counts
  UNION ALL SELECT 'not_null', 'asset_id', n, m2, m2 FROM counts
  UNION ALL SELECT 'between', 'temperature', n, m3, u3 FROM counts
  UNION ALL SELECT 'between', 'humidity', n, m4, u4 FROM counts
  UNION ALL SELECT 'between', 'power_consumption', n, m5, u5 FROM counts
  UNION ALL SELECT 'in_set', 'operating_mode', n, m6, u6 FROM counts)
SELECT rule, "column", n AS element_count, CAST(m AS BIGINT) AS missing_count,
  CAST(u AS BIGINT) AS unexpected_count, u = 0 AS success,
  (SELECT bool_and(u = 0) FROM rules) AS suite_success
FROM rules""")

CONSTRAINT_AUDIT_SQL = _q(STAR_CTES, """
, fact_telemetry_keyed AS (
  SELECT topic_partition || '-' || topic_offset AS telemetry_id, * FROM fact_telemetry),
fact_energy_keyed AS (
  SELECT concat_ws('|', time_id, site_id, building_id, asset_id) AS energy_id, * FROM fact_energy),
checks AS (
  SELECT 'dim_site' AS table_name, 'primary_key' AS constraint_name,
         count(*) - count(DISTINCT site_id) AS violations FROM dim_site
  UNION ALL SELECT 'dim_building', 'primary_key', count(*) - count(DISTINCT building_id) FROM dim_building
  UNION ALL SELECT 'dim_asset', 'primary_key', count(*) - count(DISTINCT asset_id) FROM dim_asset
  UNION ALL SELECT 'dim_time', 'primary_key', count(*) - count(DISTINCT time_id) FROM dim_time
  UNION ALL SELECT 'fact_telemetry', 'primary_key', count(*) - count(DISTINCT telemetry_id)
    FROM fact_telemetry_keyed
  UNION ALL SELECT 'fact_energy', 'primary_key', count(*) - count(DISTINCT energy_id)
    FROM fact_energy_keyed
  UNION ALL SELECT 'fact_event', 'primary_key', count(*) - count(DISTINCT event_id) FROM fact_event
  UNION ALL SELECT 'dim_time', 'unique_date_hour_minute',
    count(*) - count(DISTINCT (date, hour, minute)) FROM dim_time
  UNION ALL SELECT 'dim_time', 'not_null_date', count(*) FILTER (WHERE date IS NULL) FROM dim_time
  UNION ALL SELECT 'dim_time', 'not_null_hour', count(*) FILTER (WHERE hour IS NULL) FROM dim_time
  UNION ALL SELECT 'dim_building', 'fk_site_id', count(*) FROM dim_building c
    WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT site_id FROM dim_site WHERE site_id IS NOT NULL)
  UNION ALL SELECT 'dim_asset', 'fk_building_id', count(*) FROM dim_asset
    WHERE building_id IS NOT NULL
      AND building_id NOT IN (SELECT building_id FROM dim_building WHERE building_id IS NOT NULL)
  UNION ALL SELECT 'fact_telemetry', 'fk_time_id', count(*) FROM fact_telemetry
    WHERE time_id IS NOT NULL AND time_id NOT IN (SELECT time_id FROM dim_time)
  UNION ALL SELECT 'fact_telemetry', 'fk_site_id', count(*) FROM fact_telemetry
    WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT site_id FROM dim_site WHERE site_id IS NOT NULL)
  UNION ALL SELECT 'fact_telemetry', 'fk_building_id', count(*) FROM fact_telemetry
    WHERE building_id IS NOT NULL
      AND building_id NOT IN (SELECT building_id FROM dim_building WHERE building_id IS NOT NULL)
  UNION ALL SELECT 'fact_telemetry', 'fk_asset_id', count(*) FROM fact_telemetry
    WHERE asset_id IS NOT NULL AND asset_id NOT IN (SELECT asset_id FROM dim_asset WHERE asset_id IS NOT NULL)
  UNION ALL SELECT 'fact_energy', 'fk_time_id', count(*) FROM fact_energy
    WHERE time_id IS NOT NULL AND time_id NOT IN (SELECT time_id FROM dim_time)
  UNION ALL SELECT 'fact_energy', 'fk_site_id', count(*) FROM fact_energy
    WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT site_id FROM dim_site WHERE site_id IS NOT NULL)
  UNION ALL SELECT 'fact_energy', 'fk_building_id', count(*) FROM fact_energy
    WHERE building_id IS NOT NULL
      AND building_id NOT IN (SELECT building_id FROM dim_building WHERE building_id IS NOT NULL)
  UNION ALL SELECT 'fact_energy', 'fk_asset_id', count(*) FROM fact_energy
    WHERE asset_id IS NOT NULL AND asset_id NOT IN (SELECT asset_id FROM dim_asset WHERE asset_id IS NOT NULL)
  UNION ALL SELECT 'fact_event', 'fk_time_id', count(*) FROM fact_event
    WHERE time_id IS NOT NULL AND time_id NOT IN (SELECT time_id FROM dim_time)
  UNION ALL SELECT 'fact_event', 'fk_asset_id', count(*) FROM fact_event
    WHERE asset_id IS NOT NULL AND asset_id NOT IN (SELECT asset_id FROM dim_asset WHERE asset_id IS NOT NULL))
SELECT table_name, constraint_name, CAST(violations AS BIGINT) AS violations FROM checks""")

HIERARCHY_EDGES_SQL = """
SELECT DISTINCT site_id AS src, building_id AS dst, 'CONTAINS' AS relationship FROM placements
WHERE site_id IS NOT NULL AND building_id IS NOT NULL
UNION
SELECT DISTINCT building_id, asset_id, 'CONTAINS' FROM placements
WHERE building_id IS NOT NULL AND asset_id IS NOT NULL"""
HIERARCHY_VERTICES_SQL = _q(STAR_CTES, """
, v AS (
  SELECT DISTINCT site_id AS id, 'Site' AS label FROM placements WHERE site_id IS NOT NULL
  UNION SELECT DISTINCT building_id, 'Building' FROM placements WHERE building_id IS NOT NULL
  UNION SELECT DISTINCT asset_id, 'Asset' FROM placements WHERE asset_id IS NOT NULL)
SELECT v.id, v.label, v.label || ' ' || v.id AS name,
  CASE WHEN v.label = 'Asset' THEN a.asset_type END AS type
FROM v LEFT JOIN dim_asset a ON v.label = 'Asset' AND a.asset_id = v.id""")
HIERARCHY_ANCESTORS_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT 'Site' AS src_label, site_id AS src, 'Building' AS dst_label, building_id AS dst
  FROM placements WHERE site_id IS NOT NULL AND building_id IS NOT NULL
  UNION
  SELECT DISTINCT 'Building', building_id, 'Asset', asset_id FROM placements
  WHERE building_id IS NOT NULL AND asset_id IS NOT NULL),
up(label, id, anc_label, ancestor, depth) AS (
  SELECT dst_label, dst, src_label, src, 1 FROM edges
  UNION
  SELECT u.label, u.id, e.src_label, e.src, u.depth + 1
  FROM up u JOIN edges e ON e.dst_label = u.anc_label AND e.dst = u.ancestor)
SELECT id, ancestor, CAST(min(depth) AS INTEGER) AS depth FROM up GROUP BY label, id, anc_label, ancestor"""
HIERARCHY_ENERGY_ROLLUP_SQL = _q(STAR_CTES, """
, v AS (
  SELECT DISTINCT site_id AS id, 'Site' AS label FROM placements WHERE site_id IS NOT NULL
  UNION SELECT DISTINCT building_id, 'Building' FROM placements WHERE building_id IS NOT NULL
  UNION SELECT DISTINCT asset_id, 'Asset' FROM placements WHERE asset_id IS NOT NULL),
contains AS (
  SELECT DISTINCT asset_id, 'Asset' AS label, asset_id AS id FROM placements WHERE asset_id IS NOT NULL
  UNION SELECT DISTINCT asset_id, 'Building', building_id FROM placements
    WHERE asset_id IS NOT NULL AND building_id IS NOT NULL
  UNION SELECT DISTINCT asset_id, 'Site', site_id FROM placements
    WHERE asset_id IS NOT NULL AND building_id IS NOT NULL AND site_id IS NOT NULL)
SELECT v.label, v.id,
  CAST((SELECT sum(f.energy_kwh) FROM contains c JOIN fact_energy f ON f.asset_id = c.asset_id
        WHERE c.label = v.label AND c.id = v.id) AS DECIMAL(20,2)) AS energy
FROM v""")

ORACLES: dict[str, str] = {
    "bronze_backfill": BRONZE_SQL,
    "bronze_stream": BRONZE_SQL,
    "silver_stream": SILVER_SQL,
    "stream_restart": SILVER_SQL,
    "silver_compaction": SILVER_SQL,
    "stream_failover": SILVER_SQL,
    "bronze_rejects": BRONZE_REJECTS_SQL,
    "gold_batch": HOURLY_ENERGY_SQL,
    "gold_incremental_refresh": HOURLY_ENERGY_SQL,
    "gold_daily_utilization": DAILY_UTILIZATION_SQL,
    "gold_avg_environment": AVG_ENVIRONMENT_SQL,
    "streaming_hourly_energy": HOURLY_ENERGY_VALUES_SQL,
    "streaming_daily_utilization": DAILY_UTILIZATION_VALUES_SQL,
    "streaming_avg_environment": AVG_ENVIRONMENT_VALUES_SQL,
    "fact_event_load": FACT_EVENT_SQL,
    "event_stream_load": FACT_EVENT_SQL,
    "dim_time_build": DIM_TIME_SQL,
    "dim_time_upsert": DIM_TIME_SQL,
    "dim_asset_build": DIM_ASSET_SQL,
    "metadata_upsert_stream": DIM_ASSET_SQL,
    "dim_building_build": DIM_BUILDING_SQL,
    "dim_site_build": DIM_SITE_SQL,
    "top_assets_by_energy": TOP_ASSETS_BY_ENERGY_SQL,
    "site_avg_daily_energy": SITE_AVG_DAILY_ENERGY_SQL,
    "frequent_fault_assets": FREQUENT_FAULT_ASSETS_SQL,
    "silent_assets": SILENT_ASSETS_SQL,
    "silent_assets_by_site": SILENT_ASSETS_BY_SITE_SQL,
    "building_hourly_utilization": BUILDING_HOURLY_UTILIZATION_SQL,
    "site_energy_spikes": SITE_ENERGY_SPIKES_SQL,
    "site_daily_energy": SITE_DAILY_ENERGY_SQL,
    "site_daily_energy_all_sites": SITE_DAILY_ENERGY_ALL_SITES_SQL,
    "asset_latest_reading_all": ASSET_LATEST_READING_ALL_SQL,
    "asset_health": ASSET_HEALTH_SQL,
    "site_assets": SITE_ASSETS_SQL,
    "site_assets_all": SITE_ASSETS_ALL_SQL,
    "site_total_energy": SITE_TOTAL_ENERGY_SQL,
    "site_active_assets": SITE_ACTIVE_ASSETS_SQL,
    "site_high_severity_count": SITE_HIGH_SEVERITY_COUNT_SQL,
    "site_event_distribution": SITE_EVENT_DISTRIBUTION_SQL,
    "site_event_distribution_all_sites": SITE_EVENT_DISTRIBUTION_ALL_SITES_SQL,
    "site_energy_overview": SITE_ENERGY_OVERVIEW_SQL,
    "site_hourly_load_profile": SITE_HOURLY_LOAD_PROFILE_SQL,
    "asset_reporting_gaps": ASSET_REPORTING_GAPS_SQL,
    "fault_reading_context": FAULT_READING_CONTEXT_SQL,
    "site_energy_by_asset_type": SITE_ENERGY_BY_ASSET_TYPE_SQL,
    "metered_energy_hourly": METERED_ENERGY_HOURLY_SQL,
    "asset_reliability": ASSET_RELIABILITY_SQL,
    "dim_asset_history": DIM_ASSET_HISTORY_SQL,
    "asset_register_reconciliation": ASSET_REGISTER_RECONCILIATION_SQL,
    "lakehouse_rebuild": LAKEHOUSE_SIZES_SQL,
    "topic_delivery_audit": TOPIC_DELIVERY_AUDIT_SQL,
    "message_field_profile": MESSAGE_FIELD_PROFILE_SQL,
    "building_incidents": BUILDING_INCIDENTS_SQL,
    "asset_fault_rate_by_mode": ASSET_FAULT_RATE_BY_MODE_SQL,
    "telemetry_quality_check": QUALITY_SQL,
    "streaming_quality_counts": QUALITY_SQL,
    "constraint_audit": CONSTRAINT_AUDIT_SQL,
    "hierarchy_edges": HIERARCHY_EDGES_SQL,
    "hierarchy_import": HIERARCHY_VERTICES_SQL,
    "hierarchy_ancestors": HIERARCHY_ANCESTORS_SQL,
    "hierarchy_energy_rollup": HIERARCHY_ENERGY_ROLLUP_SQL,
}
