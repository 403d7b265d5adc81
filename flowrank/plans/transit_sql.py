"""SQL restatements of the transit jobs, for checking them with DuckDB.

Each constant is a complete DuckDB query over the raw tables registered as
views under their own names (``taps``, ``tap_lines``, ``stations``,
``festival_lines``).  They restate each job's rules in plain SQL, with no
attention to scale, so the Spark plans can be compared with an independent
reading of the same rules.  DuckDB rounds when casting a double to an
integer, so every truncation is written with ``trunc``.
"""

from __future__ import annotations

# Validation, de-duplication and the day-type list, shared by every query below.
_BASE = r"""
firsts AS (
    SELECT tap_id, card_id, deal_time, station_id, type, received_at
    FROM (SELECT *, row_number() OVER (PARTITION BY tap_id ORDER BY received_at) AS rn FROM taps)
    WHERE rn = 1
),
spaced AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(deal_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN deal_time
            WHEN regexp_full_match(deal_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z')
                THEN substr(deal_time, 1, 10) || ' ' || substr(deal_time, 12, 8)
            WHEN regexp_full_match(deal_time, '[0-9]{14}')
                THEN substr(deal_time, 1, 4) || '-' || substr(deal_time, 5, 2) || '-' || substr(deal_time, 7, 2) || ' '
                     || substr(deal_time, 9, 2) || ':' || substr(deal_time, 11, 2) || ':' || substr(deal_time, 13, 2)
        END AS spaced_time
    FROM firsts
),
parsed AS (
    SELECT *, try_strptime(spaced_time, '%Y-%m-%d %H:%M:%S') AS tap_time FROM spaced
),
judged AS (
    SELECT *,
        CASE
            WHEN NOT coalesce(regexp_full_match(trim(card_id), '[0-9]{9}'), false) THEN 'bad_card'
            WHEN tap_time IS NULL THEN 'bad_time'
            WHEN coalesce(trim(station_id), '') = '' THEN 'bad_station'
            WHEN NOT coalesce(regexp_full_match(trim(type), '[0-9]{2}'), false) THEN 'bad_type'
        END AS reason
    FROM parsed
),
clean_taps AS MATERIALIZED (
    SELECT tap_id, trim(card_id) AS card_id, tap_time, CAST(tap_time AS DATE) AS tap_date,
           trim(station_id) AS station_id, trim(type) AS type, received_at
    FROM judged WHERE reason IS NULL
),
cal_fields AS (
    SELECT line_no, string_split(regexp_replace(text, ',+$', ''), ',') AS f
    FROM festival_lines WHERE line_no <> 1
),
calendar AS (
    SELECT f[1] AS date_text, arg_max(f[2], line_no) AS code
    FROM cal_fields WHERE len(f) = 2 GROUP BY f[1]
),
calendar_days AS (
    SELECT date_text, code,
        CASE WHEN code = '1' THEN 'weekday' WHEN code = '2' THEN 'weekend' ELSE 'holiday' END AS day_type
    FROM calendar
)"""

# Trips: an entry directly followed by an exit of the same card.
_TRIPS = _BASE + r""",
seq AS (
    SELECT card_id, tap_time, station_id, type,
        lead(type) OVER w AS next_type, lead(tap_time) OVER w AS next_time, lead(station_id) OVER w AS next_station
    FROM clean_taps WHERE type IN ('21', '22')
    WINDOW w AS (PARTITION BY card_id ORDER BY tap_time, CASE WHEN type = '22' THEN 0 ELSE 1 END, station_id, tap_id)
),
legs AS (
    SELECT card_id, tap_time AS o_time, next_time AS d_time, station_id AS origin_id, next_station AS destination_id
    FROM seq WHERE type = '21' AND next_type = '22'
),
trips AS MATERIALIZED (
    SELECT l.card_id, l.o_time, l.d_time, l.origin_id, l.destination_id,
        coalesce(so.station_name, l.origin_id) AS origin,
        coalesce(sd.station_name, l.destination_id) AS destination,
        CAST(l.o_time AS DATE) AS date,
        coalesce(c.day_type, '-1') AS day_type,
        lpad(CAST(hour(l.o_time) AS VARCHAR), 2, '0') || ':'
            || lpad(CAST(minute(l.o_time) // 15 * 15 AS VARCHAR), 2, '0') AS bucket,
        date_sub('second', l.o_time, l.d_time) AS duration_s
    FROM legs l
    LEFT JOIN stations so ON so.station_id = l.origin_id
    LEFT JOIN stations sd ON sd.station_id = l.destination_id
    LEFT JOIN calendar_days c ON c.date_text = strftime(CAST(l.o_time AS DATE), '%Y-%m-%d')
),
zoned AS MATERIALIZED (
    SELECT t.*,
        coalesce(zo.district, '-1') AS origin_district, coalesce(zd.district, '-1') AS destination_district,
        coalesce(zo.traffic_zone, '-1') AS origin_traffic_zone,
        coalesce(zd.traffic_zone, '-1') AS destination_traffic_zone,
        CASE WHEN hour(o_time) * 3600 + minute(o_time) * 60 + second(o_time) BETWEEN 25200 AND 32399 THEN 'mor'
             WHEN hour(o_time) * 3600 + minute(o_time) * 60 + second(o_time) BETWEEN 61200 AND 71999 THEN 'eve'
        END AS period
    FROM trips t
    LEFT JOIN stations zo ON zo.station_id = t.origin_id
    LEFT JOIN stations zd ON zd.station_id = t.destination_id
)"""


def _over_trips(body: str) -> str:
    return f"WITH {_TRIPS},\nanswer AS (\n{body}\n)\nSELECT * FROM answer"


def _over_taps(body: str) -> str:
    return f"WITH {_BASE},\nanswer AS (\n{body}\n)\nSELECT * FROM answer"


def _flow(n: str = "count(*)", network: bool = False) -> str:
    scale = " * 1.52::DOUBLE" if network else ""
    return f"CAST(trunc(CAST({n} AS DOUBLE) / 0.87::DOUBLE{scale}) AS BIGINT)"


def _avg(value: str) -> str:
    return f"CAST(trunc(avg({value})) AS BIGINT)"


INGEST_TAPS = _over_taps("SELECT * FROM clean_taps")

TAP_QUALITY_REPORT = _over_taps("""
    SELECT coalesce(reason, 'valid') AS outcome, count(*) AS rows FROM judged GROUP BY 1
    UNION ALL
    SELECT 'duplicate', (SELECT count(*) FROM taps) - (SELECT count(DISTINCT tap_id) FROM taps)
    WHERE (SELECT count(*) FROM taps) > (SELECT count(DISTINCT tap_id) FROM taps)
""")

DUPLICATE_TAPS = """
SELECT tap_id, count(*) AS copies, min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT received_at) > 1 AS resent
FROM taps GROUP BY tap_id HAVING count(*) > 1
"""

NORMALIZED_TAP_TIMES = _over_taps("""
    SELECT tap_id, deal_time, tap_time, CAST(tap_time AS DATE) AS tap_date,
           CAST(hour(tap_time) * 3600 + minute(tap_time) * 60 + second(tap_time) AS INTEGER) AS second_of_day
    FROM parsed
""")

LOAD_CALENDAR = _over_taps("SELECT date_text, code, day_type FROM calendar_days")

DATE_DAY_TYPES = _over_taps("""
    SELECT t.tap_date, coalesce(c.day_type, '-1') AS day_type, count(*) AS taps
    FROM clean_taps t LEFT JOIN calendar_days c ON c.date_text = strftime(t.tap_date, '%Y-%m-%d')
    GROUP BY ALL
""")

LATE_TAPS_REPORT = _over_taps("""
    SELECT CAST(received_at AS DATE) AS received_date,
           CAST(CAST(received_at AS DATE) - tap_date AS INTEGER) AS lateness_days, count(*) AS taps
    FROM clean_taps GROUP BY ALL
""")

TAPS_BY_STATION_DAY = _over_taps("""
    SELECT tap_date, station_id, count(*) FILTER (WHERE type = '21') AS entries,
           count(*) FILTER (WHERE type = '22') AS exits
    FROM clean_taps WHERE type IN ('21', '22') GROUP BY ALL
""")

APPROX_DISTINCT_RIDERS_EXACT = _over_taps("""
    SELECT tap_date, station_id, count(DISTINCT card_id) AS riders
    FROM clean_taps WHERE type = '21' GROUP BY ALL
""")

STATION_TRANSITION_COUNTS = _over_taps("""
    SELECT from_station_id, to_station_id, count(*) AS pairs FROM (
        SELECT station_id AS from_station_id,
               lead(station_id) OVER (PARTITION BY card_id ORDER BY tap_time, tap_id) AS to_station_id,
               lead(tap_id) OVER (PARTITION BY card_id ORDER BY tap_time, tap_id) AS next_id
        FROM clean_taps
    ) WHERE next_id IS NOT NULL GROUP BY ALL
""")

BUILD_TRIPS = _over_trips("SELECT card_id, o_time, d_time, origin_id, destination_id, origin, destination, "
                          "date, day_type, bucket, duration_s FROM trips")

DAILY_FLOW = _over_trips(f"SELECT day_type, date, {_flow(network=True)} AS flow FROM trips GROUP BY ALL")

BUCKET_FLOW = _over_trips(f"SELECT bucket, {_flow(network=True)} AS flow FROM trips GROUP BY ALL")

BUCKET_FLOW_SIZES = _over_trips(f"""
    WITH m AS (SELECT size, (hour(o_time) * 60 + minute(o_time)) // minutes * minutes AS start FROM trips
               CROSS JOIN (VALUES ('10min', 10), ('30min', 30), ('hour', 60)) AS s(size, minutes))
    SELECT size, lpad(CAST(start // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(start % 60 AS VARCHAR), 2, '0') AS bucket,
           {_flow(network=True)} AS flow
    FROM m GROUP BY ALL
""")

BUCKET_FLOW_BY_DATE = _over_trips(f"SELECT date, bucket, {_flow(network=True)} AS flow FROM trips GROUP BY ALL")

AVERAGE_DAILY_FLOW = _over_trips(f"""
    WITH d AS (SELECT day_type, date, {_flow(network=True)} AS flow FROM trips GROUP BY ALL)
    SELECT day_type, {_avg('flow')} AS flow FROM d GROUP BY ALL
""")

TOP_OD = _over_trips(f"""
    WITH d AS (SELECT date, day_type, origin, destination, {_flow()} AS daily FROM trips GROUP BY ALL),
    a AS (SELECT day_type, origin, destination, {_avg('daily')} AS avg_flow FROM d GROUP BY ALL),
    r AS (SELECT *, row_number() OVER (PARTITION BY day_type ORDER BY avg_flow DESC, origin, destination) AS rn FROM a)
    SELECT day_type, origin, destination, avg_flow FROM r WHERE rn <= 10
""")

TOP_OD_TIES = _over_trips(f"""
    WITH d AS (SELECT date, day_type, origin, destination, {_flow()} AS daily FROM trips GROUP BY ALL),
    a AS (SELECT day_type, origin, destination, {_avg('daily')} AS avg_flow FROM d GROUP BY ALL),
    r AS (SELECT *, rank() OVER (PARTITION BY day_type ORDER BY avg_flow DESC) AS place FROM a)
    SELECT day_type, origin, destination, avg_flow, place FROM r WHERE place <= 10
""")

_HOUR_CELLS = f"""
    h AS (SELECT *, lpad(CAST(hour(o_time) AS VARCHAR), 2, '0') || ':00' AS hour_bucket FROM trips),
    d AS (SELECT date, hour_bucket AS bucket, day_type, origin, destination, {_flow()} AS daily FROM h GROUP BY ALL),
    cells AS (SELECT bucket, day_type, origin, destination, {_avg('daily')} AS avg_flow FROM d GROUP BY ALL)"""

TOP_OD_PEAK = _over_trips(f"""
    WITH {_HOUR_CELLS},
    r AS (SELECT *, row_number() OVER (PARTITION BY day_type ORDER BY avg_flow DESC, bucket, origin, destination) AS rn
          FROM cells)
    SELECT bucket, day_type, origin, destination, avg_flow FROM r WHERE rn <= 10
""")

TOP_OD_BUSIEST_BUCKET = _over_trips(f"""
    WITH {_HOUR_CELLS},
    best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY day_type, origin, destination
                                                         ORDER BY avg_flow DESC, bucket) AS b FROM cells) WHERE b = 1),
    r AS (SELECT *, row_number() OVER (PARTITION BY day_type ORDER BY avg_flow DESC, bucket, origin, destination) AS rn
          FROM best)
    SELECT bucket, day_type, origin, destination, avg_flow FROM r WHERE rn <= 10
""")

TOP_OD_RUSH_BUCKETS = _over_trips(f"""
    WITH {_HOUR_CELLS},
    r AS (SELECT *, row_number() OVER (PARTITION BY day_type ORDER BY avg_flow DESC, bucket, origin, destination) AS rn
          FROM cells WHERE bucket IN ('07:00', '08:00', '17:00', '18:00', '19:00'))
    SELECT bucket, day_type, origin, destination, avg_flow FROM r WHERE rn <= 10
""")

_STATION_SIDES = f"""
    di AS (SELECT date, day_type, origin AS station, {_flow()} AS daily FROM trips GROUP BY ALL),
    dout AS (SELECT date, day_type, destination AS station, {_flow()} AS daily FROM trips GROUP BY ALL),
    i AS (SELECT day_type, station, {_avg('daily')} AS in_flow FROM di GROUP BY ALL),
    o AS (SELECT day_type, station, {_avg('daily')} AS out_flow FROM dout GROUP BY ALL)"""

STATION_IN_OUT = _over_trips(f"""
    WITH {_STATION_SIDES}
    SELECT i.day_type, i.station, in_flow, out_flow, in_flow + out_flow AS total_avg
    FROM i JOIN o ON i.day_type = o.day_type AND i.station = o.station
""")

STATION_IN_OUT_FULL = _over_trips(f"""
    WITH {_STATION_SIDES}
    SELECT coalesce(i.day_type, o.day_type) AS day_type, coalesce(i.station, o.station) AS station,
           coalesce(in_flow, 0) AS in_flow, coalesce(out_flow, 0) AS out_flow,
           coalesce(in_flow, 0) + coalesce(out_flow, 0) AS total_avg
    FROM i FULL JOIN o ON i.day_type = o.day_type AND i.station = o.station
""")

TOP_RUSH_STATIONS = _over_trips(f"""
    WITH d AS (SELECT date, day_type, origin AS station, period, {_flow()} AS daily FROM zoned
               WHERE period IS NOT NULL GROUP BY ALL),
    a AS (SELECT day_type, station, period, {_avg('daily')} AS avg_flow FROM d GROUP BY ALL),
    r AS (SELECT *, row_number() OVER (PARTITION BY day_type, period ORDER BY avg_flow DESC, station) AS rn FROM a)
    SELECT day_type, station, period, avg_flow FROM r WHERE rn <= 10
""")

ZONE_OD = _over_trips(f"""
    WITH d AS (SELECT date, day_type, origin_district AS origin_zone, destination_district AS destination_zone,
                      {_flow()} AS daily FROM zoned GROUP BY ALL)
    SELECT day_type, origin_zone, destination_zone, {_avg('daily')} AS avg_flow FROM d GROUP BY ALL
""")

TRAFFIC_ZONE_OD = _over_trips(f"""
    WITH d AS (SELECT date, day_type, origin_traffic_zone AS origin_zone, destination_traffic_zone AS destination_zone,
                      {_flow()} AS daily FROM zoned GROUP BY ALL)
    SELECT day_type, origin_zone, destination_zone, {_avg('daily')} AS avg_flow FROM d GROUP BY ALL
""")

ZONE_OD_PEAK = _over_trips(f"""
    WITH d AS (SELECT date, day_type, period, origin_district AS origin_zone, destination_district AS destination_zone,
                      {_flow()} AS daily FROM zoned WHERE period IS NOT NULL GROUP BY ALL)
    SELECT day_type, period, origin_zone, destination_zone, {_avg('daily')} AS avg_flow FROM d GROUP BY ALL
""")


def _zone_in_out(level: str, peak: bool) -> str:
    keys = "day_type, period, zone" if peak else "day_type, zone"
    where = "WHERE period IS NOT NULL" if peak else ""
    on = " AND ".join(f"i.{k} = o.{k}" for k in keys.split(", "))
    return _over_trips(f"""
    WITH di AS (SELECT date, {keys.replace('zone', f'origin_{level} AS zone')}, {_flow()} AS daily FROM zoned {where}
                GROUP BY ALL),
    dout AS (SELECT date, {keys.replace('zone', f'destination_{level} AS zone')}, {_flow()} AS daily FROM zoned
             {where} GROUP BY ALL),
    i AS (SELECT {keys}, {_avg('daily')} AS in_flow FROM di GROUP BY ALL),
    o AS (SELECT {keys}, {_avg('daily')} AS out_flow FROM dout GROUP BY ALL)
    SELECT {', '.join('i.' + k for k in keys.split(', '))}, in_flow, out_flow, in_flow + out_flow AS total_avg
    FROM i JOIN o ON {on}
""")


ZONE_IN_OUT = _zone_in_out("district", False)
ZONE_IN_OUT_PEAK = _zone_in_out("district", True)
TRAFFIC_ZONE_IN_OUT = _zone_in_out("traffic_zone", False)

OD_MATRIX_DAILY = _over_trips(f"""
    SELECT date, day_type, origin_id, destination_id, count(*) AS trips, {_flow()} AS flow FROM trips GROUP BY ALL
""")

LINE_DAILY_FLOW = _over_trips(f"""
    SELECT t.date, coalesce(s.line_name, '-1') AS line, count(*) AS trips, {_flow()} AS flow
    FROM trips t LEFT JOIN stations s ON s.station_id = t.origin_id GROUP BY ALL
""")

STATION_HOURLY_PROFILE = _over_trips(f"""
    WITH di AS (SELECT date, day_type, origin_id AS station_id, CAST(hour(o_time) AS INTEGER) AS hour,
                       {_flow()} AS daily FROM trips GROUP BY ALL),
    dout AS (SELECT date, day_type, destination_id AS station_id, CAST(hour(d_time) AS INTEGER) AS hour,
                    {_flow()} AS daily FROM trips GROUP BY ALL),
    i AS (SELECT day_type, station_id, hour, {_avg('daily')} AS in_flow FROM di GROUP BY ALL),
    o AS (SELECT day_type, station_id, hour, {_avg('daily')} AS out_flow FROM dout GROUP BY ALL)
    SELECT coalesce(i.day_type, o.day_type) AS day_type, coalesce(i.station_id, o.station_id) AS station_id,
           coalesce(i.hour, o.hour) AS hour, coalesce(in_flow, 0) AS in_flow, coalesce(out_flow, 0) AS out_flow
    FROM i FULL JOIN o ON i.day_type = o.day_type AND i.station_id = o.station_id AND i.hour = o.hour
""")

TRIPS_MATCHING_DAYS = _over_trips("""
    SELECT card_id, o_time, date FROM trips WHERE regexp_full_match(strftime(date, '%Y-%m-%d'), '2017-04-.*')
""")

RUSH_PERIOD_TRIPS = _over_trips("""
    SELECT card_id, o_time, origin, date, day_type, period FROM zoned WHERE period IS NOT NULL
""")

TRIP_ZONES = _over_trips("""
    SELECT card_id, o_time, origin_district, destination_district, origin_traffic_zone, destination_traffic_zone
    FROM zoned
""")

TRIP_DURATIONS = _over_trips("""
    SELECT origin, destination, count(*) AS trips, avg(duration_s) AS mean_duration_s,
           min(duration_s) AS min_duration_s, max(duration_s) AS max_duration_s
    FROM trips GROUP BY ALL
""")

UNMATCHED_TAPS = _over_trips("""
    WITH used AS (
        SELECT CAST(o_time AS DATE) AS tap_date, origin_id AS station_id, '21' AS type, count(*) AS n
        FROM trips GROUP BY ALL
        UNION ALL
        SELECT CAST(d_time AS DATE), destination_id, '22', count(*) FROM trips GROUP BY ALL
    ),
    used_sum AS (SELECT tap_date, station_id, type, sum(n) AS n FROM used GROUP BY ALL),
    all_taps AS (SELECT tap_date, station_id, type, count(*) AS n FROM clean_taps WHERE type IN ('21', '22')
                 GROUP BY ALL)
    SELECT a.tap_date, a.station_id, a.type, CAST(a.n - coalesce(u.n, 0) AS BIGINT) AS taps
    FROM all_taps a LEFT JOIN used_sum u
      ON a.tap_date = u.tap_date AND a.station_id = u.station_id AND a.type = u.type
    WHERE a.n - coalesce(u.n, 0) > 0
""")

COMMUTE_PAIRS = _over_trips("""
    WITH m AS (SELECT card_id, origin_id, destination_id, count(*) AS trips FROM zoned
               WHERE day_type = 'weekday' AND period = 'mor' GROUP BY ALL),
    r AS (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY trips DESC, origin_id, destination_id) AS rn FROM m)
    SELECT card_id, origin_id AS home_station_id, destination_id AS work_station_id, trips
    FROM r WHERE rn = 1 AND trips >= 3
""")

FREQUENT_RIDERS = _over_trips("""
    SELECT card_id, count(*) AS trips, count(DISTINCT date) AS active_days
    FROM trips GROUP BY card_id ORDER BY trips DESC, card_id LIMIT 100
""")

PASSENGER_ATTRIBUTES = _over_trips("""
    WITH counted AS (SELECT card_id, origin_id, destination_id, count(*) AS n FROM trips GROUP BY ALL),
    pairs AS (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY n DESC, origin_id, destination_id) AS rn FROM counted),
    used AS (SELECT card_id, count(DISTINCT station_id) AS stations_used
             FROM (SELECT card_id, origin_id AS station_id FROM trips UNION ALL SELECT card_id, destination_id FROM trips) GROUP BY ALL)
    SELECT t.card_id, count(*) AS trips, count(DISTINCT date) AS active_days, min(o_time) AS first_trip, max(o_time) AS last_trip,
           any_value(u.stations_used) AS stations_used, any_value(p.origin_id) AS usual_origin_id, any_value(p.destination_id) AS usual_destination_id,
           count(*) FILTER (WHERE day_type = 'weekday') AS weekday_trips, count(*) FILTER (WHERE period IS NOT NULL) AS rush_trips, avg(duration_s) AS mean_duration_s
    FROM zoned t JOIN pairs p ON p.card_id = t.card_id AND p.rn = 1 JOIN used u ON u.card_id = t.card_id GROUP BY t.card_id
""")

NETWORK_OCCUPANCY = _over_trips(f"""
    WITH instants AS (SELECT unnest(generate_series(time_bucket(INTERVAL 15 minutes, o_time), d_time, INTERVAL 15 minutes)) AS instant, o_time, d_time FROM trips)
    SELECT instant, count(*) AS trips, {_flow(network=True)} AS passengers FROM instants WHERE o_time <= instant AND instant < d_time GROUP BY instant
""")

# Pairs the taps known on every receiving date anew.
DAILY_FLOW_REVISIONS = _over_taps(f"""
    WITH days AS (SELECT DISTINCT CAST(received_at AS DATE) AS as_of FROM taps),
    seq AS (SELECT as_of, CAST(tap_time AS DATE) AS date, type, lead(type) OVER w AS next_type FROM clean_taps JOIN days ON CAST(received_at AS DATE) <= as_of
            WHERE type IN ('21', '22') WINDOW w AS (PARTITION BY as_of, card_id ORDER BY tap_time, CASE WHEN type = '22' THEN 0 ELSE 1 END, station_id, tap_id)),
    flows AS (SELECT as_of, date, {_flow(network=True)} AS flow FROM seq WHERE type = '21' AND next_type = '22' GROUP BY ALL),
    every AS (SELECT as_of, date, coalesce(flow, 0) AS flow FROM days CROSS JOIN (SELECT DISTINCT date FROM flows) LEFT JOIN flows USING (as_of, date)),
    changes AS (SELECT date, as_of, flow, flow - coalesce(lag(flow) OVER (PARTITION BY date ORDER BY as_of), 0) AS change FROM every)
    SELECT * FROM changes WHERE change <> 0
""")

SPLIT_TAP_LINES = """
WITH parts AS (SELECT file_name, line_no, string_split(line, ',') AS f FROM tap_lines WHERE line <> '')
SELECT file_name, line_no,
       nullif(f[1], '') AS record_no, nullif(f[2], '') AS card_id, nullif(f[3], '') AS terminal_id,
       nullif(f[4], '') AS type, nullif(f[5], '') AS deal_time, nullif(f[6], '') AS line_name,
       nullif(f[7], '') AS station_name, nullif(f[8], '') AS extra
FROM parts
"""

QUARANTINE = _over_taps("""
    SELECT tap_id, received_at, reason, card_id, deal_time, station_id, type FROM judged WHERE reason IS NOT NULL
""")

STATION_ENTRIES = _over_taps("""
    SELECT tap_date, station_id, count(*) AS entries FROM clean_taps WHERE type = '21' GROUP BY ALL
""")

ON_TIME_ENTRIES_BY_QUARTER_HOUR = _over_taps("""
    SELECT time_bucket(INTERVAL 15 MINUTE, tap_time) AS window_start,
           time_bucket(INTERVAL 15 MINUTE, tap_time) + INTERVAL 15 MINUTE AS window_end, count(*) AS entries
    FROM judged
    WHERE reason IS NULL AND trim(type) = '21' AND received_at - tap_time <= INTERVAL 24 HOUR
    GROUP BY ALL
""")



def _tap_time_sql(col: str) -> str:
    """DuckDB expression parsing a tap time text column, as the jobs do."""
    return rf"""try_strptime(CASE
            WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN {col}
            WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?Z')
                THEN substr({col}, 1, 10) || ' ' || substr({col}, 12, 8)
            WHEN regexp_full_match({col}, '[0-9]{{14}}')
                THEN substr({col}, 1, 4) || '-' || substr({col}, 5, 2) || '-' || substr({col}, 7, 2) || ' '
                     || substr({col}, 9, 2) || ':' || substr({col}, 11, 2) || ':' || substr({col}, 13, 2)
        END, '%Y-%m-%d %H:%M:%S')"""


# Valid lines of the older gate feed, one per record number, in the clean tap layout.
_LEGACY = rf""",
line_parts AS (SELECT file_name, line_no, line, string_split(line, ',') AS f FROM tap_lines WHERE line <> ''),
line_fields AS (
    SELECT file_name, line_no, line, nullif(f[1], '') AS record_no, nullif(f[2], '') AS card_id, nullif(f[4], '') AS type,
           nullif(f[5], '') AS deal_time, nullif(f[6], '') AS line_name, nullif(f[7], '') AS station_name
    FROM line_parts
),
station_names AS (SELECT line_name, station_name, min(station_id) AS station_id FROM stations GROUP BY ALL),
line_parsed AS (
    SELECT l.*, {_tap_time_sql('l.deal_time')} AS tap_time, n.station_id
    FROM line_fields l
    LEFT JOIN station_names n ON n.line_name = l.line_name AND n.station_name = l.station_name
),
line_valid AS (
    SELECT *, row_number() OVER (PARTITION BY CAST(record_no AS BIGINT) ORDER BY file_name, line_no) AS pick
    FROM line_parsed
    WHERE coalesce(regexp_full_match(record_no, '[0-9]+'), false) AND try_cast(record_no AS BIGINT) IS NOT NULL
      AND coalesce(regexp_full_match(card_id, '[0-9]{{9}}'), false)
      AND coalesce(regexp_full_match(type, '[0-9]{{2}}'), false)
      AND tap_time IS NOT NULL AND station_id IS NOT NULL
),
legacy_taps AS MATERIALIZED (
    SELECT CAST(record_no AS BIGINT) AS record_no, card_id, tap_time, CAST(tap_time AS DATE) AS tap_date,
           station_id, type, file_name, line_no
    FROM line_valid WHERE pick = 1
)"""

INGEST_TAP_LINES = f"WITH {_BASE}{_LEGACY}\nSELECT * FROM legacy_taps"

REFUSED_TAP_LINES = f"WITH {_BASE}{_LEGACY}" + """,
line_judged AS (
    SELECT file_name, line_no, line, CASE
        WHEN NOT coalesce(regexp_full_match(record_no, '[0-9]+'), false) OR try_cast(record_no AS BIGINT) IS NULL THEN 'bad_record'
        WHEN NOT coalesce(regexp_full_match(card_id, '[0-9]{9}'), false) THEN 'bad_card'
        WHEN NOT coalesce(regexp_full_match(type, '[0-9]{2}'), false) THEN 'bad_type'
        WHEN tap_time IS NULL THEN 'bad_time'
        WHEN station_id IS NULL THEN 'bad_station' END AS reason
    FROM line_parsed
)
SELECT file_name, line_no, reason, line FROM line_judged WHERE reason IS NOT NULL
"""

BUILD_TRIPS_ALL_FEEDS = "WITH " + (_BASE + _LEGACY + ",\nall_taps AS (\n"
                                   "    SELECT card_id, tap_time, station_id, type, tap_id AS seq_id FROM clean_taps\n"
                                   "    UNION ALL\n"
                                   "    SELECT card_id, tap_time, station_id, type, record_no FROM legacy_taps\n)"
                                   + _TRIPS[len(_BASE):]
                                   .replace("FROM clean_taps WHERE type IN ('21', '22')",
                                            "FROM all_taps WHERE type IN ('21', '22')")
                                   .replace("station_id, tap_id)", "station_id, seq_id)")) + (
    "\nSELECT card_id, o_time, d_time, origin_id, destination_id, origin, destination, date, day_type, bucket, "
    "duration_s FROM trips")
