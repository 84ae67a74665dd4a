"""DuckDB SQL stating what the jobs return, used by the tests as an independent check.

Each statement runs over views named like the tables (``readings``, ``event_lines``, ...)
and is written from the row rules, not from the Spark plans: windows over whole tables,
correlated counts and plain joins, with no attention to scale.
"""

from __future__ import annotations

# Readings with a sensor and an event time, one row per reading_id.
KEYED_READINGS = """
keyed AS (
  SELECT DISTINCT ON (reading_id) *
  FROM readings WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL
)"""

# Valid rows of the clean readings table, one row per reading_id.
CLEAN_READINGS_SQL = """
SELECT DISTINCT ON (reading_id)
  reading_id, sensor_id, make_timestamp(ts_ms * 1000) AS ts, temperature, ingest_ts
FROM readings
WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL AND temperature IS NOT NULL
"""

SENSOR_ID_PROJECTION_SQL = "SELECT sensor_id FROM readings"

SINGLE_SENSOR_FILTER_SQL = "SELECT * FROM readings WHERE sensor_id = 'sn-core-01'"

READINGS_UNION_SQL = """
SELECT * FROM readings WHERE sensor_id = 'sn-core-01'
UNION ALL SELECT * FROM readings WHERE sensor_id = 'sn-core-02'
UNION ALL SELECT * FROM readings WHERE sensor_id = 'sn-core-03'
"""

FREEZING_ALARM_SQL = """
SELECT DISTINCT ON (reading_id)
  reading_id, sensor_id, temperature, coalesce(temperature < 32.0, false) AS is_alarm
FROM readings
"""


def _windowed(size_ms: int, time_expr: str = "ts_ms") -> str:
    return f"({time_expr}) - ((({time_expr}) % {size_ms}) + {size_ms}) % {size_ms}"


ALARM_COUNTS_PER_WINDOW_SQL = f"""
WITH {KEYED_READINGS},
w AS (SELECT sensor_id, {_windowed(60000)} AS ws, temperature FROM keyed)
SELECT sensor_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       count(*) FILTER (WHERE temperature < 32.0) AS n_alarms, count(*) AS n_rows
FROM w GROUP BY sensor_id, ws HAVING count(*) FILTER (WHERE temperature < 32.0) > 0
"""

TUMBLING_AVG_TEMP_SQL = f"""
WITH {KEYED_READINGS},
w AS (SELECT sensor_id, {_windowed(5000)} AS ws, temperature FROM keyed)
SELECT sensor_id, avg(temperature) AS avg_temp,
       make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end
FROM w GROUP BY sensor_id, ws
"""

TUMBLING_AVG_ARRIVAL_TIME_SQL = f"""
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM readings WHERE sensor_id IS NOT NULL),
w AS (SELECT sensor_id, {_windowed(5000, "epoch_us(ingest_ts) // 1000")} AS ws, temperature FROM r)
SELECT sensor_id, avg(temperature) AS avg_temp,
       make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end
FROM w GROUP BY sensor_id, ws
"""

TUMBLING_MIN_MAX_TEMP_SQL = f"""
WITH {KEYED_READINGS},
w AS (SELECT sensor_id, {_windowed(5000)} AS ws, temperature FROM keyed)
SELECT sensor_id, min(temperature) AS min_temp, max(temperature) AS max_temp,
       make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end
FROM w GROUP BY sensor_id, ws
"""

SLIDING_MIN_TEMP_SQL = f"""
WITH {KEYED_READINGS},
s AS (SELECT sensor_id, {_windowed(5000)} AS ws, temperature FROM keyed
      UNION ALL SELECT sensor_id, {_windowed(5000)} - 5000 AS ws, temperature FROM keyed)
SELECT sensor_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       min(temperature) AS min_temp
FROM s GROUP BY sensor_id, ws
"""

SENSOR_WINDOW_PROFILE_SQL = f"""
WITH {KEYED_READINGS},
w AS (SELECT sensor_id, {_windowed(60000)} AS ws, temperature FROM keyed)
SELECT sensor_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       count(*) AS n, count(temperature) AS n_temp, avg(temperature) AS avg_temp,
       min(temperature) AS min_temp, max(temperature) AS max_temp
FROM w GROUP BY sensor_id, ws
"""

SENSOR_RUNNING_MIN_SQL = f"""
WITH {KEYED_READINGS}
SELECT reading_id, sensor_id,
       make_timestamp(first_value(ts_ms) OVER w * 1000) AS first_ts,
       min(temperature) OVER w AS min_temp
FROM keyed
WINDOW w AS (PARTITION BY sensor_id ORDER BY ingest_ts, reading_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SENSOR_RUNNING_REDUCE_SQL = f"""
WITH {KEYED_READINGS},
s AS (SELECT *, row_number() OVER w AS step, min(temperature) OVER w AS run_min
      FROM keyed WHERE temperature IS NOT NULL
      WINDOW w AS (PARTITION BY sensor_id ORDER BY ingest_ts, reading_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT reading_id, sensor_id,
       CASE WHEN step = 1 THEN ts_ms ELSE 0 END AS ts_ms,
       CASE WHEN step = 1 THEN temperature ELSE run_min END AS temperature
FROM s
"""

LATE_READINGS_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM readings WHERE ts_ms IS NOT NULL),
m AS (SELECT sensor_id, ts_ms,
             max(ts_ms) OVER (ORDER BY ingest_ts, reading_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm
      FROM r)
SELECT sensor_id, count(*) AS n, count(*) FILTER (WHERE ts_ms < wm) AS n_late,
       max(wm - ts_ms) FILTER (WHERE ts_ms < wm) AS max_behind_ms
FROM m GROUP BY sensor_id
"""

READINGS_LATE_CORRECTED_AVG_SQL = f"""
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM readings
           WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL AND temperature IS NOT NULL),
m AS (SELECT sensor_id, temperature, {_windowed(5000)} AS ws,
             max(ts_ms) OVER (ORDER BY ingest_ts, reading_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm
      FROM r)
SELECT sensor_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       count(*) AS n, avg(temperature) AS avg_temp
FROM m WHERE wm IS NULL OR wm < ws + 5000 - 1 + 5000
GROUP BY sensor_id, ws
"""

EARLY_COUNTS_CLOCK_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM readings WHERE sensor_id = 'sn-core-01'),
w AS (SELECT sensor_id, epoch_us(ingest_ts) AS us, epoch_us(ingest_ts) - epoch_us(ingest_ts) % 10000000 AS ws FROM r),
win AS (SELECT sensor_id, ws, min(us) AS f, count(*) AS total FROM w GROUP BY sensor_id, ws),
ticks AS (SELECT sensor_id, ws, unnest(range(f - f % 1000000 + 1000000, ws + 10000000, 1000000)) AS s FROM win)
SELECT k.sensor_id, make_timestamp(k.ws) AS window_start, make_timestamp(k.ws + 10000000) AS window_end,
       make_timestamp(k.s) AS emit_ts,
       (SELECT count(*) FROM w WHERE w.sensor_id = k.sensor_id AND w.ws = k.ws AND w.us < k.s) AS n,
       false AS is_final
FROM ticks k
UNION ALL
SELECT sensor_id, make_timestamp(ws), make_timestamp(ws + 10000000), make_timestamp(ws + 10000000), total, true
FROM win
"""

GATE_CTES = f"""
{KEYED_READINGS.strip()},
c AS (SELECT * FROM gate_commands WHERE duration_ms > 0),
e AS (
  SELECT sensor_id, ts_ms AS t, 2 AS rk, reading_id AS id, NULL::INTEGER AS flag FROM keyed
  UNION ALL SELECT sensor_id, ts_ms, 1, command_id, 1 FROM c
  UNION ALL SELECT sensor_id, ts_ms + duration_ms, 0, command_id, 0 FROM c
),
g AS (SELECT *, last_value(flag IGNORE NULLS) OVER (
        PARTITION BY sensor_id ORDER BY t, rk, id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS state
      FROM e),
passed AS (SELECT k.* FROM g JOIN keyed k ON g.rk = 2 AND g.id = k.reading_id WHERE g.state = 1)"""

TIMED_GATE_SQL = f"""
WITH {GATE_CTES.strip()}
SELECT reading_id, sensor_id, make_timestamp(ts_ms * 1000) AS ts, temperature FROM passed
"""

GATED_WINDOW_AVG_SQL = f"""
WITH {GATE_CTES.strip()},
w AS (SELECT sensor_id, {_windowed(5000)} AS ws, temperature FROM passed)
SELECT sensor_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       count(*) AS n, avg(temperature) AS avg_temp
FROM w GROUP BY sensor_id, ws
"""

# Every raw event line with its parse (key, number, ts_ms, valid).
PARSED_LINES = """
parsed AS (
  SELECT *, CASE WHEN num IS NULL THEN NULL
                 WHEN channel IN ('sec-a', 'sec-b') THEN num * 1000
                 WHEN channel = 'ms-a' THEN num END AS ts_ms
  FROM (
    SELECT *, f[1] AS key,
           CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+')
                THEN TRY_CAST(f[2] AS BIGINT) END AS num
    FROM (SELECT *, string_split(line, ' ') AS f FROM event_lines)
  )
),
ev AS (SELECT line_id, channel, key, ts_ms, received_ts FROM parsed WHERE ts_ms IS NOT NULL),
mb AS (
  SELECT *, max(ts_ms) OVER (ORDER BY received_ts, line_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM ev
)"""

PARSE_EVENT_LINES_SQL = f"""
WITH {PARSED_LINES}
SELECT line_id, channel, key, make_timestamp(ts_ms * 1000) AS ts, received_ts FROM ev
"""

EVENT_LINES_REJECT_SUMMARY_SQL = f"""
WITH {PARSED_LINES}
SELECT channel, count(*) AS n_lines, count(ts_ms) AS n_valid, count(*) - count(ts_ms) AS n_bad
FROM parsed GROUP BY channel
"""

BOUNDED_WATERMARK_PER_ROW_SQL = f"""
WITH {PARSED_LINES}
SELECT line_id, key, make_timestamp(ts_ms * 1000) AS ts, make_timestamp((max_before - 5000) * 1000) AS watermark
FROM mb
"""

ASCENDING_WATERMARK_PER_ROW_SQL = f"""
WITH {PARSED_LINES}
SELECT line_id, key, make_timestamp(ts_ms * 1000) AS ts, make_timestamp((max_before - 1) * 1000) AS watermark
FROM mb
"""

UNION_WATERMARK_SQL = f"""
WITH {PARSED_LINES},
u AS (
  SELECT line_id, channel, key,
         max(CASE WHEN channel = 'sec-a' THEN ts_ms END) OVER w AS a,
         max(CASE WHEN channel = 'sec-b' THEN ts_ms END) OVER w AS b
  FROM ev WHERE channel IN ('sec-a', 'sec-b')
  WINDOW w AS (ORDER BY received_ts, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT line_id, channel, key,
       CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN make_timestamp((least(a, b) - 1) * 1000) END AS watermark
FROM u
"""


def _window_count_sql(delay_ms: int, size_ms: int) -> str:
    return f"""
WITH {PARSED_LINES},
w AS (SELECT key, {_windowed(size_ms)} AS ws, max_before - {delay_ms} AS wm FROM mb)
SELECT key, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + {size_ms}) * 1000) AS window_end,
       count(*) AS n
FROM w WHERE wm IS NULL OR ws + {size_ms} - 1 > wm
GROUP BY key, ws
"""


EVENT_TIME_WINDOW_COUNT_SQL = _window_count_sql(5000, 10000)
CUSTOM_WATERMARK_WINDOW_COUNT_SQL = _window_count_sql(10000, 10000)
LATE_WINDOW_SPLIT_SQL = _window_count_sql(1, 10000)

LATE_ROW_SPLIT_SQL = f"""
WITH {PARSED_LINES}
SELECT line_id, key, make_timestamp(ts_ms * 1000) AS ts, coalesce(ts_ms < max_before - 1, false) AS is_late
FROM mb
"""

LATENESS_REPORT_PER_KEY_SQL = f"""
WITH {PARSED_LINES},
w AS (SELECT key, ts_ms, {_windowed(10000)} AS ws, max_before - 1 AS wm FROM mb)
SELECT key, count(*) AS n, count(*) FILTER (WHERE ts_ms < wm) AS n_behind,
       count(*) FILTER (WHERE ws + 10000 - 1 <= wm) AS n_closed
FROM w GROUP BY key
"""

# Rows of event_lines with their status under 5 s windows, 5 s delay and 5 s lateness.
LATENESS_STATUS = f"""
st AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < ws + 4999 THEN 0
                 WHEN wm < ws + 4999 + 5000 THEN 1 ELSE 2 END AS status
  FROM (SELECT line_id, key, received_ts, {_windowed(5000)} AS ws, max_before - 5000 AS wm FROM mb)
),
ontime AS (SELECT key, ws, count(*) AS n FROM st WHERE status = 0 GROUP BY key, ws),
late AS (SELECT key, ws, row_number() OVER (PARTITION BY key, ws ORDER BY received_ts, line_id) AS rk
         FROM st WHERE status = 1)"""

ALLOWED_LATENESS_COUNTS_SQL = f"""
WITH {PARSED_LINES}, {LATENESS_STATUS.strip()}
SELECT key, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       n, false AS is_update
FROM ontime
UNION ALL
SELECT l.key, make_timestamp(l.ws * 1000), make_timestamp((l.ws + 5000) * 1000),
       coalesce(o.n, 0) + l.rk, o.n IS NOT NULL OR l.rk > 1
FROM late l LEFT JOIN ontime o ON o.key = l.key AND o.ws = l.ws
"""

WINDOW_COUNT_UPSERT_SQL = f"""
WITH {PARSED_LINES}, {LATENESS_STATUS.strip()}
SELECT key, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       count(*) AS n
FROM st WHERE status < 2 GROUP BY key, ws
"""

EARLY_COUNTS_EVENT_TIME_SQL = f"""
WITH {PARSED_LINES},
x AS (
  SELECT line_id, key, ts_ms, {_windowed(10000)} AS ws, max_before - 1 AS wmb,
         greatest(coalesce(max_before, ts_ms), ts_ms) - 1 AS wma,
         row_number() OVER (ORDER BY received_ts, line_id) AS pos
  FROM mb
),
acc AS (SELECT * FROM x WHERE wmb IS NULL OR ws + 9999 > wmb),
ticks AS (SELECT line_id AS tick_id, pos AS tpos, wmb FROM x
          WHERE wmb IS NULL OR floor(wma / 1000) > floor(wmb / 1000)),
win AS (SELECT key, ws, min(pos) AS first_pos, count(*) AS total FROM acc GROUP BY key, ws),
pairs AS (
  SELECT w.key, w.ws, t.tick_id, t.tpos FROM win w JOIN ticks t
    ON t.tpos >= w.first_pos AND (t.wmb IS NULL OR (floor(t.wmb / 1000) + 1) * 1000 < w.ws + 10000)
)
SELECT p.key, make_timestamp(p.ws * 1000) AS window_start, make_timestamp((p.ws + 10000) * 1000) AS window_end,
       p.tick_id, count(*) AS n, false AS is_final
FROM pairs p JOIN acc a ON a.key = p.key AND a.ws = p.ws AND a.pos <= p.tpos
GROUP BY p.key, p.ws, p.tick_id
UNION ALL
SELECT key, make_timestamp(ws * 1000), make_timestamp((ws + 10000) * 1000), NULL, total, true FROM win
"""

EVENT_FOLLOWUPS_SQL = f"""
WITH {PARSED_LINES}
SELECT DISTINCT key, make_timestamp((ts_ms + 10000) * 1000) AS fire_ts FROM ev
"""

ARRIVAL_FOLLOWUPS_SQL = f"""
WITH {PARSED_LINES}
SELECT DISTINCT key, make_timestamp(epoch_us(received_ts) + 10000000) AS fire_ts FROM ev
"""

# Kept tokens of every text line: split at single ASCII white space, trailing empties dropped.
LINE_TOKENS = """
trimmed AS (
  SELECT *, rtrim(value, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS tr
  FROM text_lines
),
toks AS (
  SELECT line_id, source, received_ts,
         CASE WHEN value <> '' AND tr = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(tr, '[ \\t\\n\\x0B\\f\\r]') END AS t
  FROM trimmed
),
tokens AS (
  SELECT line_id, source, received_ts, (generate_subscripts(t, 1) - 1)::INTEGER AS pos, unnest(t) AS token
  FROM toks
)"""

TOKENIZE_LINES_SQL = f"WITH {LINE_TOKENS} SELECT line_id, pos, token FROM tokens"

WORD_COUNT_TOTALS_SQL = f"WITH {LINE_TOKENS} SELECT token AS word, count(*) AS n FROM tokens GROUP BY token"

WORD_COUNT_PER_SOURCE_SQL = f"""
WITH {LINE_TOKENS} SELECT source, token AS word, count(*) AS n FROM tokens GROUP BY source, token
"""

BATCH_WORD_RUNNING_COUNT_SQL = f"""
WITH {LINE_TOKENS}
SELECT line_id, pos, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY line_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM tokens
"""

TRENDING_WORDS_PER_HOUR_SQL = f"""
WITH {LINE_TOKENS},
words AS (SELECT date_trunc('hour', received_ts) AS hour_start, token AS word, count(*) AS n FROM tokens WHERE token <> '' GROUP BY ALL),
pairs AS (
  SELECT w.hour_start, w.word, w.n,
         (SELECT coalesce(sum(n), 0) FROM words e WHERE e.word = w.word AND e.hour_start < w.hour_start)::DOUBLE AS before,
         (SELECT sum(n) FROM words e WHERE e.hour_start = w.hour_start)::DOUBLE AS total,
         (SELECT sum(n) FROM words e WHERE e.hour_start < w.hour_start)::DOUBLE AS total_before
  FROM words w
),
scored AS (
  SELECT hour_start, word, n, total * before / total_before AS expected, (n - expected) * (n - expected) / (n + expected) AS score
  FROM pairs WHERE total_before > 0 AND n > total * before / total_before
)
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY score DESC, word))::INTEGER AS rank, word, n, expected, score
FROM scored QUALIFY rank <= 10
"""

CLICK_EXPAND_SQL = """
SELECT action_id, user_id, action
FROM user_actions, range(CASE WHEN action = 'click' THEN 2 WHEN action = 'browse' THEN 1 ELSE 0 END)
"""

# Deduplicated clicks and browses with an event time.
CLICKS_BROWSES = """
a AS (SELECT DISTINCT ON (action_id) * FROM user_actions WHERE ts_ms IS NOT NULL),
c AS (SELECT user_id, action_id AS click_id, ts_ms AS click_ms FROM a WHERE action = 'click'),
b AS (SELECT user_id, action_id AS browse_id, ts_ms AS browse_ms FROM a WHERE action = 'browse'),
pairs AS (
  SELECT c.user_id, click_id, browse_id, click_ms, browse_ms FROM c JOIN b
    ON c.user_id = b.user_id AND b.browse_ms BETWEEN c.click_ms - 600000 AND c.click_ms
)"""

CLICK_BROWSE_INTERVAL_JOIN_SQL = f"""
WITH {CLICKS_BROWSES}
SELECT user_id, click_id, browse_id, make_timestamp(click_ms * 1000) AS click_ts,
       make_timestamp(browse_ms * 1000) AS browse_ts
FROM pairs
"""

CLICK_BROWSE_PAIRS_PER_USER_SQL = f"""
WITH {CLICKS_BROWSES},
per_click AS (SELECT c.user_id, c.click_id, count(p.browse_id) AS k
              FROM c LEFT JOIN pairs p ON p.click_id = c.click_id GROUP BY c.user_id, c.click_id)
SELECT user_id, count(*) AS n_clicks, count(*) FILTER (WHERE k > 0) AS n_matched_clicks, sum(k)::BIGINT AS n_pairs
FROM per_click GROUP BY user_id
"""

ACTION_WINDOW_JOIN_SQL = f"""
WITH {CLICKS_BROWSES}
SELECT c.user_id, make_timestamp(({_windowed(10000, "c.click_ms")}) * 1000) AS window_start, click_id, browse_id
FROM c JOIN b ON c.user_id = b.user_id
  AND {_windowed(10000, "c.click_ms")} = {_windowed(10000, "b.browse_ms")}
"""

ATTRIBUTE_CO_MAP_SQL = """
SELECT name, kind, value, name || ' weighs ' || value || ' kg' AS text FROM person_attributes WHERE kind = 'weight'
UNION ALL
SELECT name, kind, value, name || ' is ' || value || ' years old' FROM person_attributes WHERE kind = 'age'
"""

WINDOWED_WORD_COUNT_SQL = f"""
WITH {LINE_TOKENS},
w AS (SELECT token, epoch_us(received_ts) - epoch_us(received_ts) % 5000000 AS ws FROM tokens)
SELECT token AS word, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end, count(*) AS n
FROM w GROUP BY token, ws
"""

SENSOR_GAP_REPORT_SQL = f"""
WITH {KEYED_READINGS},
g AS (SELECT sensor_id, ts_ms, lag(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms, reading_id) AS prev_ms FROM keyed)
SELECT sensor_id, make_timestamp(prev_ms * 1000) AS gap_start, make_timestamp(ts_ms * 1000) AS gap_end,
       ts_ms - prev_ms AS gap_ms
FROM g WHERE ts_ms - prev_ms > 60000
"""

GATE_OPEN_INTERVALS_SQL = """
WITH c AS (SELECT * FROM gate_commands WHERE duration_ms > 0),
e AS (SELECT sensor_id, ts_ms AS t, 1 AS rk, command_id FROM c
      UNION ALL SELECT sensor_id, ts_ms + duration_ms, 0, command_id FROM c),
s AS (SELECT *, rk = 1 AND coalesce(lag(rk) OVER w = 0, true) AS starts FROM e
      WINDOW w AS (PARTITION BY sensor_id ORDER BY t, rk, command_id)),
p AS (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY sensor_id ORDER BY t, rk, command_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period FROM s)
SELECT sensor_id, make_timestamp(min(t) FILTER (WHERE starts) * 1000) AS open_ts,
       make_timestamp(min(t) FILTER (WHERE rk = 0) * 1000) AS close_ts,
       arg_min(command_id, t) FILTER (WHERE starts) AS command_id
FROM p WHERE period > 0 GROUP BY sensor_id, period
"""

LATE_EVENT_LAG_HISTOGRAM_SQL = f"""
WITH {PARSED_LINES},
l AS (SELECT channel, (max_before - 1) - ts_ms AS lag FROM mb WHERE ts_ms < max_before - 1),
b AS (SELECT channel, lag, floor(log2(lag::DOUBLE))::INTEGER AS lag_bucket FROM l)
SELECT channel, lag_bucket, (1::BIGINT << lag_bucket) AS lag_from_ms, (1::BIGINT << (lag_bucket + 1)) AS lag_to_ms,
       count(*) AS n, max(lag) AS max_lag_ms
FROM b GROUP BY channel, lag_bucket
"""

GATED_READING_SHARE_PER_HOUR_SQL = f"""
WITH {GATE_CTES.strip()},
cmd AS (SELECT DISTINCT sensor_id FROM c),
tot AS (SELECT sensor_id, {_windowed(3600000)} AS h, count(*) AS n_readings
        FROM keyed WHERE sensor_id IN (SELECT sensor_id FROM cmd) GROUP BY sensor_id, h),
pas AS (SELECT sensor_id, {_windowed(3600000)} AS h, count(*) AS n_passed FROM passed GROUP BY sensor_id, h)
SELECT t.sensor_id, make_timestamp(t.h * 1000) AS hour_start, t.n_readings,
       coalesce(p.n_passed, 0) AS n_passed, coalesce(p.n_passed, 0) / t.n_readings AS share_passed
FROM tot t LEFT JOIN pas p ON p.sensor_id = t.sensor_id AND p.h = t.h
"""

SENSOR_MIN_STATE_SQL = """
SELECT sensor_id, min(temperature) AS min_temp, count(DISTINCT reading_id) AS n
FROM readings WHERE sensor_id IS NOT NULL GROUP BY sensor_id
"""

FREEZING_EPISODES_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) *, temperature < 32.0 AND NOT isnan(temperature) AS cold FROM readings
           WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL AND temperature IS NOT NULL),
s AS (SELECT *, cold AND NOT coalesce(lag(cold) OVER w, false) AS starts, lead(ts_ms) OVER w AS next_ms
      FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_ms, reading_id)),
e AS (SELECT *, sum(starts::INT) OVER (PARTITION BY sensor_id ORDER BY ts_ms, reading_id) AS k FROM s)
SELECT sensor_id, arg_min(reading_id, (ts_ms, reading_id)) AS first_reading_id, make_timestamp(min(ts_ms) * 1000) AS start_ts,
       make_timestamp(max(ts_ms) * 1000) AS end_ts,
       make_timestamp(arg_max(struct_pack(x := next_ms), (ts_ms, reading_id)).x * 1000) AS recovered_ts,
       count(*) AS n, min(temperature) AS min_temp
FROM e WHERE cold GROUP BY sensor_id, k
"""

FINITE_READINGS = """
f AS (SELECT DISTINCT ON (reading_id) * FROM readings
      WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL AND isfinite(temperature))"""

OUTLIER_READINGS_PER_WINDOW_SQL = f"""
WITH {FINITE_READINGS},
w AS (SELECT *, {_windowed(600000)} AS ws FROM f),
m AS (SELECT sensor_id, ws, count(*) AS n, quantile_disc(temperature, 0.5) AS median_temp FROM w GROUP BY ALL),
d AS (SELECT w.*, n, median_temp, abs(temperature - median_temp) AS off FROM w JOIN m USING (sensor_id, ws)),
s AS (SELECT sensor_id, ws, quantile_disc(off, 0.5) AS spread FROM d GROUP BY ALL)
SELECT reading_id, sensor_id, make_timestamp(ts_ms * 1000) AS ts, temperature, make_timestamp(ws * 1000) AS window_start,
       median_temp, spread
FROM d JOIN s USING (sensor_id, ws) WHERE n >= 5 AND off > 5 * spread
"""

TIME_WEIGHTED_AVG_PER_HOUR_SQL = f"""
WITH {FINITE_READINGS},
w AS (SELECT *, {_windowed(3600000)} AS ws FROM f),
h AS (SELECT *, coalesce(lead(ts_ms) OVER (PARTITION BY sensor_id, ws ORDER BY ts_ms, reading_id) - ts_ms, 0) AS held FROM w)
SELECT sensor_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       count(*) AS n, max(ts_ms) - min(ts_ms) AS covered_ms,
       CASE WHEN max(ts_ms) > min(ts_ms) THEN sum(temperature * held) / (max(ts_ms) - min(ts_ms))
            ELSE arg_max(temperature, (ts_ms, reading_id)) END AS avg_temp
FROM h GROUP BY sensor_id, ws
"""

TEMPERATURE_QUANTILES_PER_HOUR_SQL = f"""
WITH {FINITE_READINGS},
w AS (SELECT sensor_id, {_windowed(3600000)} AS ws, round_even(temperature * 10, 0) / 10 AS t FROM f)
SELECT sensor_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       count(*) AS n, quantile_disc(t, 0.5) AS median_temp, quantile_disc(t, 0.95) AS p95_temp
FROM w GROUP BY sensor_id, ws
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH d AS (SELECT sensor_id, epoch_us(received_ts) AS us, min(epoch_us(received_ts)) OVER k AS first_us,
                  row_number() OVER (PARTITION BY sensor_id, message_id ORDER BY received_ts, delivery_id) AS nth,
                  count(*) OVER k AS copies
           FROM reading_deliveries WHERE sensor_id IS NOT NULL WINDOW k AS (PARTITION BY sensor_id, message_id)),
h AS (SELECT *, first_us - first_us % 3600000000 AS hour_us, (us - first_us) // 1000 AS lag_ms FROM d)
SELECT sensor_id, make_timestamp(hour_us) AS hour_start, count(*) FILTER (WHERE nth = 1) AS n_readings,
       count(*) FILTER (WHERE nth = 1 AND copies > 1) AS n_repeated, count(*) FILTER (WHERE nth > 1) AS n_repeats,
       quantile_disc(lag_ms, 0.95) FILTER (WHERE nth > 1) AS p95_lag_ms, max(lag_ms) FILTER (WHERE nth > 1) AS max_lag_ms
FROM h GROUP BY sensor_id, hour_us
"""

WINDOW_COUNT_RECONCILIATION_SQL = f"""
WITH {PARSED_LINES},
w AS (SELECT *, {_windowed(10000)} AS ws FROM mb),
d AS (SELECT *, coalesce(ws + 9999 <= max_before - 5000, false) AS dropped FROM w)
SELECT key, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       count(*) FILTER (WHERE NOT dropped) AS live_n, count(*) AS full_n, max(received_ts) FILTER (WHERE dropped) AS complete_ts
FROM d GROUP BY key, ws HAVING count(*) FILTER (WHERE dropped) > 0
"""

USER_SESSION_REPORT_SQL = """
WITH r AS (SELECT DISTINCT ON (action_id) * FROM user_actions WHERE ts_ms IS NOT NULL),
s AS (SELECT *, coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) > 600000, true)::INT AS starts FROM r),
n AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts_ms, starts DESC ROWS UNBOUNDED PRECEDING) AS k FROM s),
c AS (SELECT *, min(ts_ms) FILTER (WHERE action = 'click') OVER (PARTITION BY user_id, k) AS click_ms FROM n)
SELECT user_id, make_timestamp(min(ts_ms) * 1000) AS session_start, make_timestamp(max(ts_ms) * 1000) AS session_end,
       count(*) AS n_actions, count(*) FILTER (WHERE action = 'browse') AS n_browses,
       count(*) FILTER (WHERE action = 'click') AS n_clicks, make_timestamp(min(click_ms) * 1000) AS first_click_ts,
       CASE WHEN min(click_ms) IS NOT NULL
            THEN count(*) FILTER (WHERE action = 'browse' AND ts_ms <= click_ms) END AS n_browses_before
FROM c GROUP BY user_id, k
"""

CONCURRENT_SESSIONS_PER_MINUTE_SQL = """
WITH r AS (SELECT DISTINCT ON (action_id) * FROM user_actions WHERE ts_ms IS NOT NULL),
s AS (SELECT *, coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) > 600000, true)::INT AS starts FROM r),
n AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts_ms, starts DESC ROWS UNBOUNDED PRECEDING) AS k FROM s),
x AS (SELECT user_id, k, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms FROM n GROUP BY user_id, k),
m AS (SELECT first_ms, unnest(range(first_ms // 60000, last_ms // 60000 + 1)) * 60000 AS ms FROM x),
i AS (SELECT DISTINCT ms, greatest(first_ms, ms) AS instant FROM m),
c AS (SELECT i.ms, i.instant, count(*) AS n FROM i JOIN x ON x.first_ms <= i.instant AND x.last_ms >= i.instant GROUP BY i.ms, i.instant),
p AS (SELECT ms, max(n) AS peak FROM c GROUP BY ms)
SELECT make_timestamp(ms * 1000) AS minute_start, count(*) FILTER (WHERE first_ms >= ms) AS n_started, count(*) AS n_open, any_value(peak) AS peak
FROM m JOIN p USING (ms) GROUP BY ms
"""

RECENT_AVG_PER_READING_SQL = f"""
WITH {FINITE_READINGS}
SELECT a.reading_id, a.sensor_id, make_timestamp(a.ts_ms * 1000) AS ts, a.temperature,
       sum(b.temperature * pow(2, (b.ts_ms - a.ts_ms) / 300000)) / sum(pow(2, (b.ts_ms - a.ts_ms) / 300000)) AS recent_avg
FROM f a JOIN f b ON b.sensor_id = a.sensor_id AND b.ts_ms <= a.ts_ms
GROUP BY a.reading_id, a.sensor_id, a.ts_ms, a.temperature
"""

FAST_CLOCK_REPORT_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) *, ts_ms * 1000 - epoch_us(ingest_ts) AS ahead_us FROM readings WHERE ts_ms IS NOT NULL),
w AS (SELECT *, max(ts_ms) OVER earlier AS newest, max(ts_ms) FILTER (WHERE ahead_us <= 0) OVER earlier AS newest_slow FROM r
      WINDOW earlier AS (ORDER BY ingest_ts, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
setters AS (SELECT DISTINCT ON (ts_ms) ts_ms AS newest, sensor_id FROM r ORDER BY ts_ms, ingest_ts, reading_id),
charged AS (SELECT setters.sensor_id, count(*) AS n FROM w JOIN setters USING (newest)
            WHERE w.ts_ms < newest - 5000 AND NOT coalesce(w.ts_ms < newest_slow - 5000, false) GROUP BY setters.sensor_id),
fast AS (SELECT sensor_id, count(*) AS n_fast, max(ahead_us) // 1000 AS max_ahead_ms FROM r WHERE ahead_us > 0 GROUP BY sensor_id)
SELECT fast.*, coalesce(charged.n, 0) AS n_made_late
FROM fast LEFT JOIN charged ON fast.sensor_id IS NOT DISTINCT FROM charged.sensor_id
"""

TEMP_TREND_SQL = f"""
WITH {FINITE_READINGS},
w AS (SELECT *, {_windowed(600000)} AS ws FROM f),
m AS (SELECT *, ts_ms - avg(ts_ms - ws) OVER k - ws AS x, temperature - avg(temperature) OVER k AS y FROM w WINDOW k AS (PARTITION BY sensor_id, ws))
SELECT sensor_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 600000) * 1000) AS window_end, count(*) AS n,
       CASE WHEN min(ts_ms) < max(ts_ms) THEN round(sum(x * y) / sum(x * x) * 3600000, 6) END AS trend
FROM m GROUP BY sensor_id, ws
"""

ORACLES: dict[str, str] = {
    "readings_ingest": CLEAN_READINGS_SQL,
    "readings_incremental_merge": CLEAN_READINGS_SQL,
    "sensor_id_projection": SENSOR_ID_PROJECTION_SQL,
    "single_sensor_filter": SINGLE_SENSOR_FILTER_SQL,
    "readings_union": READINGS_UNION_SQL,
    "freezing_alarm": FREEZING_ALARM_SQL,
    "alarm_counts_per_window": ALARM_COUNTS_PER_WINDOW_SQL,
    "tumbling_avg_temp": TUMBLING_AVG_TEMP_SQL,
    "tumbling_avg_arrival_time": TUMBLING_AVG_ARRIVAL_TIME_SQL,
    "tumbling_min_max_temp": TUMBLING_MIN_MAX_TEMP_SQL,
    "sliding_min_temp": SLIDING_MIN_TEMP_SQL,
    "sensor_window_profile": SENSOR_WINDOW_PROFILE_SQL,
    "sensor_running_min": SENSOR_RUNNING_MIN_SQL,
    "sensor_running_reduce": SENSOR_RUNNING_REDUCE_SQL,
    "late_readings_audit": LATE_READINGS_AUDIT_SQL,
    "readings_late_corrected_avg": READINGS_LATE_CORRECTED_AVG_SQL,
    "early_counts_clock": EARLY_COUNTS_CLOCK_SQL,
    "timed_gate": TIMED_GATE_SQL,
    "gated_window_avg": GATED_WINDOW_AVG_SQL,
    "parse_event_lines": PARSE_EVENT_LINES_SQL,
    "event_lines_reject_summary": EVENT_LINES_REJECT_SUMMARY_SQL,
    "bounded_watermark_per_row": BOUNDED_WATERMARK_PER_ROW_SQL,
    "ascending_watermark_per_row": ASCENDING_WATERMARK_PER_ROW_SQL,
    "union_watermark": UNION_WATERMARK_SQL,
    "event_time_window_count": EVENT_TIME_WINDOW_COUNT_SQL,
    "custom_watermark_window_count": CUSTOM_WATERMARK_WINDOW_COUNT_SQL,
    "late_row_split": LATE_ROW_SPLIT_SQL,
    "late_window_split": LATE_WINDOW_SPLIT_SQL,
    "lateness_report_per_key": LATENESS_REPORT_PER_KEY_SQL,
    "allowed_lateness_counts": ALLOWED_LATENESS_COUNTS_SQL,
    "window_count_upsert": WINDOW_COUNT_UPSERT_SQL,
    "early_counts_event_time": EARLY_COUNTS_EVENT_TIME_SQL,
    "event_followups": EVENT_FOLLOWUPS_SQL,
    "arrival_followups": ARRIVAL_FOLLOWUPS_SQL,
    "tokenize_lines": TOKENIZE_LINES_SQL,
    "word_count_totals": WORD_COUNT_TOTALS_SQL,
    "word_count_per_source": WORD_COUNT_PER_SOURCE_SQL,
    "batch_word_running_count": BATCH_WORD_RUNNING_COUNT_SQL,
    "trending_words_per_hour": TRENDING_WORDS_PER_HOUR_SQL,
    "click_expand": CLICK_EXPAND_SQL,
    "click_browse_interval_join": CLICK_BROWSE_INTERVAL_JOIN_SQL,
    "click_browse_pairs_per_user": CLICK_BROWSE_PAIRS_PER_USER_SQL,
    "action_window_join": ACTION_WINDOW_JOIN_SQL,
    "attribute_co_map": ATTRIBUTE_CO_MAP_SQL,
    "sensor_gap_report": SENSOR_GAP_REPORT_SQL,
    "late_event_lag_histogram": LATE_EVENT_LAG_HISTOGRAM_SQL,
    "gated_reading_share_per_hour": GATED_READING_SHARE_PER_HOUR_SQL,
    "gate_open_intervals": GATE_OPEN_INTERVALS_SQL,
    "freezing_episodes": FREEZING_EPISODES_SQL,
    "outlier_readings_per_window": OUTLIER_READINGS_PER_WINDOW_SQL,
    "temperature_quantiles_per_hour": TEMPERATURE_QUANTILES_PER_HOUR_SQL,
    "time_weighted_avg_per_hour": TIME_WEIGHTED_AVG_PER_HOUR_SQL,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT_SQL,
    "window_count_reconciliation": WINDOW_COUNT_RECONCILIATION_SQL,
    "user_session_report": USER_SESSION_REPORT_SQL,
    "concurrent_sessions_per_minute": CONCURRENT_SESSIONS_PER_MINUTE_SQL,
    "recent_avg_per_reading": RECENT_AVG_PER_READING_SQL,
    "fast_clock_report": FAST_CLOCK_REPORT_SQL,
    "socket_windowed_word_count": WINDOWED_WORD_COUNT_SQL,
    "streaming_readings_ingest": CLEAN_READINGS_SQL,
    "streaming_freezing_alarm": FREEZING_ALARM_SQL,
    "streaming_parse_event_lines": PARSE_EVENT_LINES_SQL,
    "streaming_word_count_totals": WORD_COUNT_TOTALS_SQL,
    "streaming_tumbling_avg": TUMBLING_AVG_TEMP_SQL,
    "streaming_temp_trend": TEMP_TREND_SQL,
    "streaming_sensor_min_state": SENSOR_MIN_STATE_SQL,
    "streaming_interval_join": CLICK_BROWSE_INTERVAL_JOIN_SQL,
    "streaming_window_join": ACTION_WINDOW_JOIN_SQL,
}
