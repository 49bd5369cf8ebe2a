"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is the final SELECT of one job. It reads the named layers of
``LAYERS``, which restate the build from the raw tables ``trip_records``,
``station_feed`` and ``service_zones``. :func:`with_layers` joins the two
into one statement. The tests compare each job's Spark result with its
statement; the SQL is written from the job definitions, not from the Spark
code, so the two are independent statements of the same result.

Rounded ratios round the decimal value (``CAST(x AS DECIMAL(38, 12))``),
half away from zero. Rounded mean durations are total whole seconds over
60 times the count, computed in one division.
"""

from __future__ import annotations

LAYERS = r"""
cur AS (
    SELECT * FROM trip_records
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY landed_at DESC, source_file DESC) = 1
),
chk AS (
    SELECT *,
        CASE
            WHEN member_casual IS NULL OR member_casual NOT IN ('member', 'casual') THEN 'member_casual'
            WHEN rideable_type IS NULL OR rideable_type NOT IN ('classic_bike', 'electric_bike') THEN 'rideable_type'
            WHEN NOT (
                coalesce(regexp_full_match(started_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?'), false)
                AND try_cast(started_at AS TIMESTAMP) IS NOT NULL
                AND coalesce(regexp_full_match(ended_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?'), false)
                AND try_cast(ended_at AS TIMESTAMP) IS NOT NULL
            ) THEN 'timestamp'
            WHEN NOT (
                (start_lat IS NULL OR regexp_full_match(start_lat, '[+-]?(\d+(\.\d*)?|\.\d+)'))
                AND (start_lng IS NULL OR regexp_full_match(start_lng, '[+-]?(\d+(\.\d*)?|\.\d+)'))
                AND (end_lat IS NULL OR regexp_full_match(end_lat, '[+-]?(\d+(\.\d*)?|\.\d+)'))
                AND (end_lng IS NULL OR regexp_full_match(end_lng, '[+-]?(\d+(\.\d*)?|\.\d+)'))
            ) THEN 'coordinate'
        END AS reason
    FROM cur
),
typed AS (
    SELECT
        ride_id, rideable_type,
        CAST(started_at AS TIMESTAMP) AS started_at,
        CAST(ended_at AS TIMESTAMP) AS ended_at,
        start_station_name, start_station_id, end_station_name, end_station_id,
        CAST(start_lat AS DOUBLE) AS start_lat, CAST(start_lng AS DOUBLE) AS start_lng,
        CAST(end_lat AS DOUBLE) AS end_lat, CAST(end_lng AS DOUBLE) AS end_lng,
        member_casual AS user_type,
        trunc((epoch_us(CAST(ended_at AS TIMESTAMP)) - epoch_us(CAST(started_at AS TIMESTAMP))) / 1000000.0) / 60.0
            AS trip_duration_minutes,
        source_file, landed_at
    FROM chk WHERE reason IS NULL
),
quarantine AS (
    SELECT ride_id, reason, source_file, landed_at FROM chk WHERE reason IS NOT NULL
),
latest_doc AS (
    SELECT body FROM station_feed ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1
),
stations AS (
    SELECT
        el ->> 'short_name' AS station_id,
        el ->> 'name' AS station_name,
        nullif(CAST(el ->> 'capacity' AS BIGINT), 0) AS capacity,
        CAST(el ->> 'lat' AS DOUBLE) AS lat,
        CAST(el ->> 'lon' AS DOUBLE) AS lng
    FROM (SELECT unnest(json_extract(body, '$.data.stations[*]')) AS el FROM latest_doc)
),
station_cap AS (
    SELECT station_id, max(capacity) AS capacity FROM stations WHERE station_id IS NOT NULL GROUP BY station_id
),
raw_ends AS (
    SELECT start_station_id AS sid, start_station_name AS nm, start_lat AS lat, start_lng AS lng FROM typed
    UNION ALL
    SELECT end_station_id, end_station_name, end_lat, end_lng FROM typed
),
pts AS (
    SELECT sid, nm, avg(lat) AS lat, avg(lng) AS lng, count(*) AS n
    FROM raw_ends WHERE sid IS NOT NULL AND nm IS NOT NULL GROUP BY sid, nm
),
pts_l AS (
    SELECT p.*, c.station_id IS NOT NULL AS listed FROM pts p LEFT JOIN station_cap c ON c.station_id = p.sid
),
name_stats AS (
    SELECT nm, count(*) AS n_ids, count(*) FILTER (WHERE listed) AS n_listed FROM pts_l GROUP BY nm
),
listed_pick AS (SELECT nm, min(sid) AS sid FROM pts_l WHERE listed GROUP BY nm),
busy_pick AS (
    SELECT nm, sid FROM pts_l QUALIFY row_number() OVER (PARTITION BY nm ORDER BY n DESC, sid ASC) = 1
),
cand AS (
    SELECT p.sid, p.nm, p.lat, p.lng,
        CASE WHEN s.n_ids = 1 OR s.n_listed >= 2 THEN p.sid
             WHEN s.n_listed = 1 THEN l.sid
             ELSE b.sid END AS cand_id
    FROM pts_l p
    JOIN name_stats s ON s.nm = p.nm
    LEFT JOIN listed_pick l ON l.nm = p.nm
    LEFT JOIN busy_pick b ON b.nm = p.nm
),
mapping AS (
    SELECT c.sid AS station_id, c.nm AS station_name, c.cand_id AS candidate_canonical_id,
        CASE WHEN c.lat IS NOT NULL AND c.lng IS NOT NULL AND q.lat IS NOT NULL AND q.lng IS NOT NULL
              AND 2 * 6371008.8 * asin(sqrt(
                    pow(sin(radians(q.lat - c.lat) / 2), 2)
                    + cos(radians(c.lat)) * cos(radians(q.lat)) * pow(sin(radians(q.lng - c.lng) / 2), 2))) <= 100
             THEN c.cand_id ELSE c.sid END AS canonical_station_id
    FROM cand c JOIN pts q ON q.sid = c.cand_id AND q.nm = c.nm
),
valid AS (
    SELECT * FROM typed WHERE trip_duration_minutes >= 1 AND trip_duration_minutes < 120
),
resolved AS (
    SELECT v.*,
        coalesce(v.start_station_id LIKE 'JC%' OR v.start_station_id LIKE 'HB%', false) AS s_out,
        coalesce(v.end_station_id LIKE 'JC%' OR v.end_station_id LIKE 'HB%', false) AS e_out,
        ms.canonical_station_id AS s_canon, me.canonical_station_id AS e_canon
    FROM valid v
    LEFT JOIN mapping ms ON ms.station_id = v.start_station_id AND ms.station_name = v.start_station_name
    LEFT JOIN mapping me ON me.station_id = v.end_station_id AND me.station_name = v.end_station_name
),
masked AS (
    SELECT ride_id,
        CASE WHEN s_out THEN NULL ELSE coalesce(s_canon, start_station_id) END AS start_station_id,
        CASE WHEN e_out THEN NULL ELSE coalesce(e_canon, end_station_id) END AS end_station_id,
        user_type, rideable_type, started_at, ended_at,
        CAST(started_at AS DATE) AS trip_date,
        CAST(hour(started_at) AS BIGINT) AS trip_hour,
        dayname(started_at) AS day_of_week,
        dayofweek(started_at) IN (0, 6) AS is_weekend,
        trip_duration_minutes,
        CASE WHEN s_out THEN NULL ELSE start_station_name END AS start_station_name,
        CASE WHEN e_out THEN NULL ELSE end_station_name END AS end_station_name,
        CASE WHEN s_out THEN NULL ELSE start_lat END AS start_lat,
        CASE WHEN s_out THEN NULL ELSE start_lng END AS start_lng,
        CASE WHEN e_out THEN NULL ELSE end_lat END AS end_lat,
        CASE WHEN e_out THEN NULL ELSE end_lng END AS end_lng
    FROM resolved
),
enriched AS (
    SELECT ride_id, start_station_id, end_station_id, user_type, rideable_type, started_at, ended_at,
        trip_date, trip_hour, day_of_week, is_weekend,
        start_station_id = end_station_id AS is_round_trip,
        trip_duration_minutes,
        CASE WHEN start_lat IS NULL OR start_lng IS NULL OR end_lat IS NULL OR end_lng IS NULL THEN NULL
             ELSE 2 * 6374.59574 * asin(sqrt(least(1.0,
                pow(sin(radians(end_lat - start_lat) / 2), 2)
                + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin(radians(end_lng - start_lng) / 2), 2))))
        END AS trip_distance_km,
        start_station_name, end_station_name, start_lat, start_lng, end_lat, end_lng
    FROM masked
),
facts AS (
    SELECT ride_id, start_station_id, end_station_id, user_type, rideable_type, started_at, ended_at,
        trip_date, trip_hour, day_of_week, is_weekend, is_round_trip, trip_duration_minutes, trip_distance_km
    FROM enriched
),
ends AS (
    SELECT 'start' AS side, ride_id, start_station_id AS station_id, start_station_name AS station_name,
        start_lat AS lat, start_lng AS lng, user_type, trip_date FROM enriched
    UNION ALL
    SELECT 'end', ride_id, end_station_id, end_station_name, end_lat, end_lng, user_type, trip_date FROM enriched
),
dim AS (
    SELECT e.station_id, max(e.station_name) AS station_name, avg(e.lat) AS lat, avg(e.lng) AS lng,
        count(*) AS appearance_count, max(c.capacity) AS capacity
    FROM ends e LEFT JOIN station_cap c ON c.station_id = e.station_id
    WHERE e.station_id IS NOT NULL GROUP BY e.station_id
),
departures AS (
    SELECT start_station_id AS station_id, count(*) AS departures,
        count(DISTINCT ride_id) FILTER (WHERE user_type = 'member') AS departures_member,
        count(DISTINCT ride_id) FILTER (WHERE user_type = 'casual') AS departures_casual
    FROM facts WHERE start_station_id IS NOT NULL GROUP BY start_station_id
),
arrivals AS (
    SELECT end_station_id AS station_id, count(*) AS arrivals,
        count(DISTINCT ride_id) FILTER (WHERE user_type = 'member') AS arrivals_member,
        count(DISTINCT ride_id) FILTER (WHERE user_type = 'casual') AS arrivals_casual
    FROM facts WHERE end_station_id IS NOT NULL GROUP BY end_station_id
),
day_ends AS (
    SELECT start_station_id AS station_id, trip_date, 0 AS arrived FROM facts
    UNION ALL
    SELECT end_station_id, trip_date, 1 FROM facts
),
daily_flow AS (
    SELECT station_id, trip_date, count(*) FILTER (WHERE arrived = 0) AS departures,
        count(*) FILTER (WHERE arrived = 1) AS arrivals, CAST(sum(2 * arrived - 1) AS BIGINT) AS net_flow
    FROM day_ends WHERE station_id IS NOT NULL GROUP BY ALL
),
events AS (
    SELECT start_station_id AS station_id, started_at AS ts, -1 AS delta FROM enriched WHERE start_station_id IS NOT NULL
    UNION ALL
    SELECT end_station_id, ended_at, 1 FROM enriched WHERE end_station_id IS NOT NULL
),
balances AS (
    SELECT station_id, CAST(ts AS DATE) AS event_date,
        sum(delta) OVER (PARTITION BY station_id, CAST(ts AS DATE) ORDER BY ts, delta
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bal
    FROM events
),
swing AS (
    SELECT station_id, event_date, CAST(max(bal) - min(bal) AS BIGINT) AS day_swing FROM balances GROUP BY ALL
),
swing_stats AS (
    SELECT station_id, max(day_swing) AS max_daily_swing, avg(day_swing) AS avg_daily_swing,
        count(DISTINCT event_date) AS days_observed
    FROM swing GROUP BY station_id
),
zone_polys AS (
    SELECT zone_name AS borough,
        CASE json_extract_string(geometry, '$.type')
            WHEN 'Polygon' THEN [try_cast(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
            ELSE try_cast(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][])
        END AS county_geom
    FROM service_zones
),
zone_rings AS (
    SELECT borough, polygon, unnest(poly) AS ring
    FROM (SELECT borough, unnest(county_geom) AS poly, generate_subscripts(county_geom, 1) AS polygon FROM zone_polys)
),
zone_verts AS (
    SELECT borough, polygon, ring, generate_subscripts(ring, 1) AS k FROM zone_rings
),
zone_edges AS (
    SELECT borough, polygon, ring[k][1] AS x1, ring[k][2] AS y1, ring[k + 1][1] AS x2, ring[k + 1][2] AS y2
    FROM zone_verts WHERE k < len(ring)
),
station_pts AS (
    SELECT station_id, avg(lat) AS lat, avg(lng) AS lng
    FROM (SELECT DISTINCT station_id, lat, lng FROM ends
          WHERE station_id IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL)
    GROUP BY station_id
),
pip AS (
    SELECT p.station_id, e.borough, e.polygon,
        count(*) FILTER (WHERE (e.y1 > p.lat) <> (e.y2 > p.lat)
                         AND p.lng < e.x1 + (p.lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)) AS crossings,
        bool_or((e.x2 - e.x1) * (p.lat - e.y1) - (e.y2 - e.y1) * (p.lng - e.x1) = 0
                AND p.lng BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)) AS on_edge
    FROM station_pts p
    JOIN zone_edges e ON p.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
    GROUP BY ALL
),
station_zone AS (
    SELECT s.station_id, z.borough
    FROM station_pts s
    LEFT JOIN (SELECT station_id, min(borough) AS borough FROM pip
               WHERE crossings % 2 = 1 AND NOT on_edge GROUP BY station_id) z ON z.station_id = s.station_id
),
n_days AS (SELECT count(DISTINCT trip_date) AS n_days FROM facts),
flows AS (
    SELECT d.station_id,
        coalesce(dp.departures, 0) AS departures,
        coalesce(dp.departures_member, 0) AS departures_member,
        coalesce(dp.departures_casual, 0) AS departures_casual,
        coalesce(ar.arrivals, 0) AS arrivals,
        coalesce(ar.arrivals_member, 0) AS arrivals_member,
        coalesce(ar.arrivals_casual, 0) AS arrivals_casual,
        coalesce(dp.departures, 0) + coalesce(ar.arrivals, 0) AS total_station_activity,
        coalesce(ar.arrivals, 0) - coalesce(dp.departures, 0) AS net_flow,
        n.n_days
    FROM dim d
    LEFT JOIN departures dp ON dp.station_id = d.station_id
    LEFT JOIN arrivals ar ON ar.station_id = d.station_id
    CROSS JOIN n_days n
),
flows_out AS (
    SELECT *,
        CAST(round(CAST(total_station_activity / n_days AS DECIMAL(38, 12)), 1) AS DOUBLE) AS avg_daily_station_activity,
        CAST(round(CAST(net_flow / n_days AS DECIMAL(38, 12)), 1) AS DOUBLE) AS avg_daily_net_flow
    FROM flows
),
peaks AS (
    SELECT station_id, max(net_flow) AS peak_daily_accumulation, min(net_flow) AS peak_daily_drain
    FROM daily_flow GROUP BY station_id
),
ratios_base AS (
    SELECT d.station_id, d.capacity AS c, f.total_station_activity AS a, f.net_flow AS nf, f.n_days AS nd,
        f.avg_daily_net_flow AS adnf, p.peak_daily_accumulation, p.peak_daily_drain,
        s.max_daily_swing, s.avg_daily_swing,
        CAST(round(CAST(f.net_flow / (d.capacity * f.n_days) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_daily_net_flow_per_dock
    FROM dim d
    LEFT JOIN flows_out f ON f.station_id = d.station_id
    LEFT JOIN peaks p ON p.station_id = d.station_id
    LEFT JOIN swing_stats s ON s.station_id = d.station_id
),
ratios AS (
    SELECT station_id,
        CAST(round(CAST(a / c AS DECIMAL(38, 12)), 1) AS DOUBLE) AS activity_per_dock,
        CAST(round(CAST(nf / c AS DECIMAL(38, 12)), 1) AS DOUBLE) AS net_flow_per_dock,
        CAST(round(CAST(a / (c * nd) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_daily_activity_per_dock,
        avg_daily_net_flow_per_dock,
        CAST(round(CAST(100 * avg_daily_net_flow_per_dock AS DECIMAL(38, 12)), 1) AS DOUBLE) AS avg_daily_net_flow_pct,
        CAST(round(CAST(c / nullif(abs(adnf), 0) AS DECIMAL(38, 12)), 1) AS DOUBLE) AS days_to_fill_or_drain,
        peak_daily_accumulation, peak_daily_drain,
        CAST(round(CAST(peak_daily_accumulation / c AS DECIMAL(38, 12)), 2) AS DOUBLE) AS peak_daily_accumulation_per_dock,
        CAST(round(CAST(peak_daily_drain / c AS DECIMAL(38, 12)), 2) AS DOUBLE) AS peak_daily_drain_per_dock,
        max_daily_swing, avg_daily_swing,
        CAST(round(CAST(100 * avg_daily_swing / c AS DECIMAL(38, 12)), 1) AS DOUBLE) AS avg_daily_swing_to_capacity_pct
    FROM ratios_base
),
demand AS (
    SELECT d.station_id, d.station_name, d.lat, d.lng, d.capacity, z.borough,
        f.departures, f.departures_member, f.departures_casual,
        f.arrivals, f.arrivals_member, f.arrivals_casual,
        f.total_station_activity, f.net_flow,
        r.activity_per_dock, r.net_flow_per_dock,
        f.n_days, f.avg_daily_station_activity, f.avg_daily_net_flow,
        r.avg_daily_activity_per_dock, r.avg_daily_net_flow_per_dock, r.avg_daily_net_flow_pct,
        r.days_to_fill_or_drain, r.peak_daily_accumulation, r.peak_daily_drain,
        r.peak_daily_accumulation_per_dock, r.peak_daily_drain_per_dock,
        r.max_daily_swing, r.avg_daily_swing, r.avg_daily_swing_to_capacity_pct
    FROM dim d
    LEFT JOIN station_zone z ON z.station_id = d.station_id
    LEFT JOIN flows_out f ON f.station_id = d.station_id
    LEFT JOIN ratios r ON r.station_id = d.station_id
),
routes AS (
    SELECT f.start_station_id, s.station_name AS start_station_name, s.lat AS start_lat, s.lng AS start_lng,
        f.end_station_id, e.station_name AS end_station_name, e.lat AS end_lat, e.lng AS end_lng,
        f.trip_count, f.avg_duration_minutes, f.avg_distance_km
    FROM (
        SELECT start_station_id, end_station_id, count(*) AS trip_count,
            CAST(round(CAST(sum(CAST(round(trip_duration_minutes * 60) AS BIGINT)) / (60.0 * count(trip_duration_minutes)) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_duration_minutes,
            CAST(round(CAST(avg(trip_distance_km) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_distance_km
        FROM facts WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL
    ) f
    LEFT JOIN dim s ON s.station_id = f.start_station_id
    LEFT JOIN dim e ON e.station_id = f.end_station_id
),
watchlist AS (
    SELECT station_id, station_name, capacity, peak_daily_accumulation, peak_daily_drain,
        greatest(peak_daily_accumulation, -peak_daily_drain) AS peak_abs
    FROM demand
    WHERE capacity IS NOT NULL AND peak_daily_accumulation IS NOT NULL AND peak_daily_drain IS NOT NULL
      AND greatest(peak_daily_accumulation, -peak_daily_drain) > capacity
),
chronic AS (
    SELECT station_id, station_name, capacity, avg_daily_net_flow_pct,
        CASE WHEN avg_daily_net_flow_pct > 0 THEN 'fill' WHEN avg_daily_net_flow_pct < 0 THEN 'drain' END AS direction
    FROM demand WHERE abs(avg_daily_net_flow_pct) >= 10
)
"""


def with_layers(select: str, extra: str = "") -> str:
    """One statement: the shared layers, optional extra named subqueries, a final SELECT."""
    layers = LAYERS.strip() if not extra else f"{LAYERS.strip()},\n{extra.strip()}"
    return f"WITH {layers}\n{select.strip()}"


INGEST_TRIP_RECORDS = "SELECT * FROM typed"
INVALID_TRIP_ROWS = "SELECT * FROM quarantine"
REFRESH_STATION_INFO = "SELECT station_id, station_name, capacity, lat, lng FROM stations"
LOAD_SERVICE_ZONES = "SELECT borough, county_geom FROM zone_polys"
STATION_ID_MAPPING = "SELECT * FROM mapping"
ENRICHED_TRIPS = "SELECT * FROM enriched"
TRIP_FACTS = "SELECT * FROM facts"
STATION_DIM = "SELECT * FROM dim"
STATION_DEPARTURES = "SELECT * FROM departures"
STATION_ARRIVALS = "SELECT * FROM arrivals"
STATION_DAILY_NET_FLOW = "SELECT * FROM daily_flow"
STATION_DAILY_SWING = "SELECT * FROM swing"
STATION_SWING_STATS = "SELECT * FROM swing_stats"
STATION_ZONE = "SELECT * FROM station_zone"
STATION_DEMAND_FLOWS = """
SELECT station_id, departures, departures_member, departures_casual, arrivals, arrivals_member,
    arrivals_casual, total_station_activity, net_flow, n_days, avg_daily_station_activity, avg_daily_net_flow
FROM flows_out
"""
STATION_DEMAND_RATIOS = "SELECT * FROM ratios"
STATION_DEMAND = "SELECT * FROM demand"
DEMAND_BY_TIME = """
SELECT day_of_week, trip_hour, is_weekend, user_type, count(*) AS trip_count,
    CAST(round(CAST(sum(CAST(round(trip_duration_minutes * 60) AS BIGINT)) / (60.0 * count(trip_duration_minutes)) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_duration_minutes,
    CAST(round(CAST(avg(trip_distance_km) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_distance_km
FROM facts GROUP BY ALL
"""
ROUTES = "SELECT * FROM routes ORDER BY trip_count DESC, start_station_id, end_station_id"
DAILY_TRIPS = "SELECT CAST(started_at AS DATE) AS trip_date, count(*) AS trip_count FROM typed GROUP BY ALL ORDER BY 1"

CHECK_ACCEPTED_VALUES = """
SELECT 'typed_trips' AS table_name, 'user_type' AS column_name, user_type AS value, count(*) AS rows
FROM typed WHERE user_type NOT IN ('member', 'casual') GROUP BY ALL
UNION ALL
SELECT 'typed_trips', 'rideable_type', rideable_type, count(*)
FROM typed WHERE rideable_type NOT IN ('classic_bike', 'electric_bike') GROUP BY ALL
UNION ALL
SELECT 'trip_facts', 'user_type', user_type, count(*)
FROM facts WHERE user_type NOT IN ('member', 'casual') GROUP BY ALL
"""
CHECK_CONSERVATION_BY_BIKE_TYPE = """
SELECT rideable_type, departures, arrivals, abs(departures - arrivals) / departures AS gap
FROM (SELECT rideable_type, count(start_station_id) AS departures, count(end_station_id) AS arrivals
      FROM facts GROUP BY rideable_type)
WHERE departures > 0 AND arrivals > 0
  AND abs(departures - arrivals) / departures > CASE rideable_type WHEN 'classic_bike' THEN 0.001
                                                                   WHEN 'electric_bike' THEN 0.01 END
"""
CHECK_DURATION_BOUNDS = """
SELECT ride_id, trip_duration_minutes FROM facts WHERE trip_duration_minutes < 1 OR trip_duration_minutes >= 120
"""
CHECK_OUT_OF_NETWORK_IDS = """
SELECT ride_id, start_station_id, end_station_id FROM facts
WHERE start_station_id LIKE 'JC%' OR start_station_id LIKE 'HB%' OR end_station_id LIKE 'JC%' OR end_station_id LIKE 'HB%'
"""
CHECK_DAILY_FLOW_GRAIN = """
SELECT station_id, trip_date, count(*) AS rows FROM daily_flow GROUP BY ALL HAVING count(*) > 1
"""
CHECK_CAPACITY_NULLS = """
SELECT station_id, capacity, activity_per_dock, net_flow_per_dock FROM demand
WHERE (capacity IS NULL AND (activity_per_dock IS NOT NULL OR net_flow_per_dock IS NOT NULL))
   OR (capacity IS NOT NULL AND (activity_per_dock IS NULL OR net_flow_per_dock IS NULL))
"""
CHECK_NET_FLOW_IDENTITY = """
SELECT station_id, departures, arrivals, net_flow FROM demand
WHERE net_flow IS DISTINCT FROM arrivals - departures
"""
CHECK_STATION_RELATIONSHIPS = """
SELECT f.ride_id, 'start_station_id' AS column_name, f.start_station_id AS station_id FROM facts f
WHERE f.start_station_id IS NOT NULL AND f.start_station_id NOT IN (SELECT station_id FROM dim)
UNION ALL
SELECT f.ride_id, 'end_station_id', f.end_station_id FROM facts f
WHERE f.end_station_id IS NOT NULL AND f.end_station_id NOT IN (SELECT station_id FROM dim)
"""

TOP_STATIONS = """
SELECT metric, rank, station_id, station_name, value FROM (
    SELECT 'departures' AS metric, station_id, station_name, departures AS value,
        row_number() OVER (ORDER BY departures DESC, station_id) AS rank FROM demand
    UNION ALL
    SELECT 'arrivals', station_id, station_name, arrivals,
        row_number() OVER (ORDER BY arrivals DESC, station_id) FROM demand
    UNION ALL
    SELECT 'total_station_activity', station_id, station_name, total_station_activity,
        row_number() OVER (ORDER BY total_station_activity DESC, station_id) FROM demand
) WHERE rank <= 10
"""
TOP_ROUTES = """
SELECT rank, start_station_id, start_station_name, end_station_id, end_station_name, trip_count, avg_duration_minutes
FROM (SELECT *, row_number() OVER (ORDER BY trip_count DESC, start_station_id, end_station_id) AS rank FROM routes)
WHERE rank <= 10
"""
IMBALANCE_LEADERS = """
SELECT side, rank, station_id, station_name, capacity, avg_daily_net_flow, avg_daily_net_flow_pct FROM (
    SELECT 'filler' AS side, *, row_number() OVER (ORDER BY avg_daily_net_flow_pct DESC, station_id) AS rank
    FROM demand WHERE avg_daily_net_flow_pct IS NOT NULL
    UNION ALL
    SELECT 'drainer', *, row_number() OVER (ORDER BY avg_daily_net_flow_pct ASC, station_id)
    FROM demand WHERE avg_daily_net_flow_pct IS NOT NULL
) WHERE rank <= 10
"""
IMBALANCE_DISTRIBUTION = """
SELECT count(*) AS n_stations, avg(v) AS mean_pct, quantile_cont(v, 0.5) AS median_pct,
    stddev_samp(v) AS stddev_pct, quantile_cont(v, 0.05) AS p5_pct, quantile_cont(v, 0.95) AS p95_pct
FROM (SELECT avg_daily_net_flow_pct AS v FROM demand WHERE avg_daily_net_flow_pct IS NOT NULL)
"""
CHRONIC_IMBALANCE = "SELECT * FROM chronic"
PEAK_DAY_WATCHLIST = "SELECT * FROM watchlist"
PEAK_DAY_OUTLIERS = """
SELECT o.station_id, d.capacity, o.peak_date, o.peak_net_flow, o.runner_up_net_flow,
    o.peak_net_flow / nullif(o.runner_up_net_flow, 0) AS peak_to_runner_up
FROM (
    SELECT station_id,
        max(trip_date) FILTER (WHERE pos = 1) AS peak_date,
        max(net_flow) FILTER (WHERE pos = 1) AS peak_net_flow,
        max(net_flow) FILTER (WHERE pos = 2) AS runner_up_net_flow
    FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY net_flow DESC, trip_date) AS pos
          FROM daily_flow)
    GROUP BY station_id
) o LEFT JOIN dim d ON d.station_id = o.station_id
"""
PERSISTENT_STRAIN = """
SELECT c.station_id, c.station_name, c.capacity, c.avg_daily_net_flow_pct, c.direction,
    w.peak_daily_accumulation, w.peak_daily_drain
FROM chronic c JOIN watchlist w ON w.station_id = c.station_id
"""
CAPACITY_STRAIN = """
SELECT rank, station_id, station_name, capacity, total_station_activity, avg_daily_station_activity,
    avg_daily_activity_per_dock, station_id IN (SELECT station_id FROM watchlist) AS on_peak_day_watchlist
FROM (SELECT *, row_number() OVER (ORDER BY avg_daily_activity_per_dock DESC, station_id) AS rank
      FROM demand WHERE avg_daily_activity_per_dock IS NOT NULL)
WHERE rank <= 10
"""
STATION_HOURLY_DEMAND = """
SELECT start_station_id AS station_id, day_of_week, trip_hour, count(*) AS departures
FROM facts WHERE start_station_id IS NOT NULL GROUP BY ALL
"""
ZONE_HOURLY_DEMAND = """
SELECT z.borough, f.day_of_week, f.trip_hour, count(*) AS departures
FROM facts f LEFT JOIN station_zone z ON z.station_id = f.start_station_id
WHERE f.start_station_id IS NOT NULL GROUP BY ALL
"""
ZONE_DEMAND = """
SELECT borough, count(*) AS n_stations, sum(departures) AS departures, sum(arrivals) AS arrivals,
    sum(net_flow) AS net_flow
FROM demand GROUP BY borough
"""
RIDER_TYPE_SUMMARY = """
SELECT user_type, count(*) AS trip_count, count(*) / (SELECT count(*) FROM facts) AS share,
    avg(trip_duration_minutes) AS avg_duration_minutes,
    quantile_cont(trip_duration_minutes, 0.5) AS median_duration_minutes,
    count(*) FILTER (WHERE is_weekend) AS weekend_trips,
    count(*) FILTER (WHERE NOT is_weekend) AS weekday_trips,
    (count(*) FILTER (WHERE is_weekend)) / nullif(count(*) FILTER (WHERE NOT is_weekend), 0)
        AS weekend_to_weekday_ratio
FROM facts GROUP BY user_type
"""
CASUAL_HEAVY_STATIONS = """
SELECT rank, station_id, station_name, total_station_activity, casual_activity, casual_share FROM (
    SELECT station_id, station_name, total_station_activity,
        departures_casual + arrivals_casual AS casual_activity,
        (departures_casual + arrivals_casual) / total_station_activity AS casual_share,
        row_number() OVER (ORDER BY (departures_casual + arrivals_casual) / total_station_activity DESC,
                           station_id) AS rank
    FROM demand WHERE total_station_activity > 0
) WHERE rank <= 10
"""
BIKE_TYPE_MIX = """
SELECT user_type, rideable_type, trip_count, trip_count / sum(trip_count) OVER (PARTITION BY user_type) AS share
FROM (SELECT user_type, rideable_type, count(*) AS trip_count FROM facts GROUP BY ALL)
"""
DURATION_PROFILE = """
SELECT b.bucket, coalesce(c.n, 0) AS trip_count, coalesce(c.n, 0) / nullif((SELECT count(*) FROM typed), 0) AS share
FROM (VALUES ('null'), ('negative'), ('under_1_min'), ('valid'), ('2h_or_longer')) b(bucket)
LEFT JOIN (
    SELECT CASE WHEN trip_duration_minutes IS NULL THEN 'null'
                WHEN trip_duration_minutes < 0 THEN 'negative'
                WHEN trip_duration_minutes < 1 THEN 'under_1_min'
                WHEN trip_duration_minutes < 120 THEN 'valid'
                ELSE '2h_or_longer' END AS bucket, count(*) AS n
    FROM typed GROUP BY 1
) c ON c.bucket = b.bucket
"""
ENDPOINT_PROFILE = """
SELECT count(*) AS n_trips,
    count(*) FILTER (WHERE start_station_id IS NULL) AS missing_start,
    count(*) FILTER (WHERE end_station_id IS NULL) AS missing_end,
    count(*) FILTER (WHERE start_station_id IS NULL OR end_station_id IS NULL) AS missing_either,
    count(*) FILTER (WHERE start_station_id LIKE 'JC%' OR start_station_id LIKE 'HB%') AS out_of_network_start,
    count(*) FILTER (WHERE end_station_id LIKE 'JC%' OR end_station_id LIKE 'HB%') AS out_of_network_end,
    (SELECT count(DISTINCT sid) FROM (SELECT start_station_id AS sid FROM typed UNION ALL SELECT end_station_id FROM typed)
     WHERE sid LIKE 'JC%' OR sid LIKE 'HB%') AS out_of_network_ids,
    (count(*) FILTER (WHERE start_station_id IS NULL OR end_station_id IS NULL)) / count(*) AS missing_share
FROM typed
"""
ID_RESOLUTION_SUMMARY = """
SELECT
    (SELECT count(DISTINCT station_id) FROM mapping) AS raw_ids,
    (SELECT count(DISTINCT station_id) FROM mapping WHERE canonical_station_id <> station_id) AS remapped_ids,
    (SELECT count(DISTINCT canonical_station_id) FROM mapping) AS canonical_ids,
    (SELECT count(DISTINCT station_id) FROM mapping WHERE station_id IN (SELECT station_id FROM station_cap))
        / (SELECT count(DISTINCT station_id) FROM mapping) AS match_rate_before,
    (SELECT count(DISTINCT canonical_station_id) FROM mapping
     WHERE canonical_station_id IN (SELECT station_id FROM station_cap))
        / (SELECT count(DISTINCT canonical_station_id) FROM mapping) AS match_rate_after
"""
ID_RESOLUTION_IMPACT_LAYERS = """
pairs AS (
    SELECT station_id, canonical_station_id FROM mapping WHERE canonical_station_id <> station_id
    UNION
    SELECT canonical_station_id, canonical_station_id FROM mapping WHERE canonical_station_id <> station_id
),
raw_flow AS (
    SELECT sid, sum(v) AS raw_net_flow FROM (
        SELECT start_station_id AS sid, -1 AS v FROM valid UNION ALL SELECT end_station_id, 1 FROM valid
    ) WHERE sid IS NOT NULL GROUP BY sid
)
"""
ID_RESOLUTION_IMPACT = """
SELECT p.station_id, p.canonical_station_id, coalesce(r.raw_net_flow, 0) AS raw_net_flow, d.net_flow AS merged_net_flow
FROM pairs p LEFT JOIN raw_flow r ON r.sid = p.station_id LEFT JOIN demand d ON d.station_id = p.canonical_station_id
"""
NETWORK_RECONCILIATION = """
SELECT (SELECT count(*) FROM trip_records) AS raw_rows, (SELECT count(*) FROM typed) AS typed_trips,
    (SELECT count(*) FROM quarantine) AS quarantined, (SELECT count(*) FROM facts) AS valid_trips,
    sum(departures) AS total_departures, sum(arrivals) AS total_arrivals, sum(net_flow) AS net_flow_sum
FROM demand
"""
MONTHLY_STATION_FLOW = """
SELECT station_id, month, count(*) FILTER (WHERE side = 'start') AS departures,
    count(*) FILTER (WHERE side = 'end') AS arrivals,
    count(*) FILTER (WHERE side = 'end') - count(*) FILTER (WHERE side = 'start') AS net_flow
FROM (SELECT side, station_id, CAST(date_trunc('month', trip_date) AS DATE) AS month FROM ends)
WHERE station_id IS NOT NULL GROUP BY ALL
"""
STATION_HOURLY_NET_FLOW = """
SELECT station_id, hour, count(*) FILTER (WHERE side = 'start') AS departures,
    count(*) FILTER (WHERE side = 'end') AS arrivals,
    count(*) FILTER (WHERE side = 'end') - count(*) FILTER (WHERE side = 'start') AS net_flow,
    (count(*) FILTER (WHERE side = 'end') - count(*) FILTER (WHERE side = 'start')) / (SELECT n_days FROM n_days)
        AS avg_daily_net_flow
FROM (
    SELECT 'start' AS side, start_station_id AS station_id, CAST(hour(started_at) AS BIGINT) AS hour FROM facts
    UNION ALL
    SELECT 'end', end_station_id, CAST(hour(ended_at) AS BIGINT) FROM facts
) WHERE station_id IS NOT NULL GROUP BY ALL
"""
ROUTE_PAIR_ASYMMETRY = """
SELECT least(start_station_id, end_station_id) AS station_a, greatest(start_station_id, end_station_id) AS station_b,
    sum(CASE WHEN start_station_id < end_station_id THEN trip_count ELSE 0 END) AS a_to_b,
    sum(CASE WHEN start_station_id > end_station_id THEN trip_count ELSE 0 END) AS b_to_a,
    sum(CASE WHEN start_station_id < end_station_id THEN trip_count ELSE -trip_count END) AS net_a_to_b
FROM routes WHERE start_station_id <> end_station_id GROUP BY ALL
"""
ZONE_FLOW_MATRIX = """
SELECT s.borough AS start_borough, e.borough AS end_borough, count(*) AS trip_count,
    avg(f.trip_duration_minutes) AS avg_duration_minutes
FROM facts f
LEFT JOIN station_zone s ON s.station_id = f.start_station_id
LEFT JOIN station_zone e ON e.station_id = f.end_station_id
GROUP BY ALL
"""
AREA_TRIP_VOLUME = """
SELECT CAST(floor(start_lat * 100) AS BIGINT) AS lat_cell, CAST(floor(start_lng * 100) AS BIGINT) AS lng_cell,
    count(*) AS trips, count(*) FILTER (WHERE start_station_id IS NULL) AS dockless_trips
FROM enriched WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL GROUP BY ALL
"""
STATION_DOCK_SHORTFALL = """
SELECT d.station_id, d.station_name, d.capacity, greatest(f.gain - d.capacity, 0) AS extra_docks,
    greatest(-f.loss - d.capacity, 0) AS extra_docks_drain, greatest(w.widest - d.capacity, 0) AS extra_docks_swing,
    greatest(d.capacity - w.widest, 0) AS spare_docks,
    (SELECT count(*) FROM daily_flow x WHERE x.station_id = d.station_id AND abs(x.net_flow) > d.capacity) AS days_over_capacity
FROM dim d
JOIN (SELECT station_id, max(net_flow) AS gain, min(net_flow) AS loss FROM daily_flow GROUP BY 1) f USING (station_id)
JOIN (SELECT station_id, max(day_swing) AS widest FROM swing GROUP BY 1) w USING (station_id)
WHERE d.capacity IS NOT NULL
"""
METRES_APART = """2 * 6371008.8 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2))))"""
STATION_FEED_RECONCILIATION = f"""
SELECT coalesce(d.station_id, s.station_id) AS station_id, d.station_id IS NOT NULL AS in_trips,
    s.station_id IS NOT NULL AS in_feed, coalesce(d.appearance_count, 0) AS appearance_count,
    d.station_name AS trip_name, s.feed_name, s.capacity, p.same_place
FROM dim d
FULL JOIN (SELECT station_id, max(station_name) AS feed_name, max(capacity) AS capacity FROM stations
           WHERE station_id IS NOT NULL GROUP BY 1) s ON s.station_id = d.station_id
LEFT JOIN (SELECT a.station_id, bool_or({METRES_APART} <= 100) AS same_place
           FROM dim a JOIN stations b ON a.station_id = b.station_id GROUP BY 1) p ON p.station_id = d.station_id
"""
STATION_MERGE_CANDIDATES = f"""
SELECT a.station_id AS station_a, b.station_id AS station_b, {METRES_APART} AS distance_m,
    a.station_name = b.station_name AS same_name,
    (SELECT count(DISTINCT station_id) FROM stations s WHERE s.station_id IN (a.station_id, b.station_id)) AS listed_ids,
    fa.net_flow AS net_flow_a, fb.net_flow AS net_flow_b, fa.net_flow + fb.net_flow AS merged_net_flow
FROM dim a JOIN dim b ON a.station_id < b.station_id AND {METRES_APART} <= 100
JOIN flows fa ON fa.station_id = a.station_id JOIN flows fb ON fb.station_id = b.station_id
"""
STATION_OBSERVATION_GAPS = """
SELECT station_id, min(day) AS gap_start, max(day) AS gap_end, count(*) AS days,
    CASE WHEN max(day) < min(opened) THEN 'before_first' WHEN min(day) > max(closed) THEN 'after_last' ELSE 'between' END AS kind
FROM (
    SELECT s.*, c.day, c.day - CAST(row_number() OVER (PARTITION BY s.station_id ORDER BY c.day) AS INTEGER) AS run
    FROM (SELECT station_id, min(trip_date) AS opened, max(trip_date) AS closed FROM daily_flow GROUP BY 1) s
    CROSS JOIN (SELECT CAST(unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY)) AS DATE) AS day FROM facts) c
    LEFT JOIN daily_flow f ON f.station_id = s.station_id AND f.trip_date = c.day
    WHERE f.station_id IS NULL
) GROUP BY station_id, run
"""
HEAVY_HITTER_ROUTES = """
SELECT start_station_id, end_station_id, count(*) AS est_trip_count
FROM facts WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL
HAVING count(*) >= 0.001 * (SELECT count(*) FROM facts WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL)
"""
TRIP_LANDING_QUALITY_LAYERS = r"""
ranked AS (
    SELECT t.*,
        row_number() OVER (PARTITION BY ride_id, rideable_type, started_at, ended_at, start_station_name,
            start_station_id, end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng,
            member_casual, source_file, landed_at) AS copy_no
    FROM trip_records t
),
flagged AS (
    SELECT r.source_file, r.landed_at, r.copy_no > 1 AS is_repeat,
        NOT (r.landed_at = c.landed_at AND r.source_file = c.source_file
             AND r.rideable_type IS NOT DISTINCT FROM c.rideable_type
             AND r.started_at IS NOT DISTINCT FROM c.started_at AND r.ended_at IS NOT DISTINCT FROM c.ended_at
             AND r.start_station_name IS NOT DISTINCT FROM c.start_station_name
             AND r.start_station_id IS NOT DISTINCT FROM c.start_station_id
             AND r.end_station_name IS NOT DISTINCT FROM c.end_station_name
             AND r.end_station_id IS NOT DISTINCT FROM c.end_station_id
             AND r.start_lat IS NOT DISTINCT FROM c.start_lat AND r.start_lng IS NOT DISTINCT FROM c.start_lng
             AND r.end_lat IS NOT DISTINCT FROM c.end_lat AND r.end_lng IS NOT DISTINCT FROM c.end_lng
             AND r.member_casual IS NOT DISTINCT FROM c.member_casual) AS is_outdated,
        coalesce(r.landed_at > greatest(
            CASE WHEN regexp_full_match(r.started_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                 THEN try_cast(r.started_at AS TIMESTAMP) END,
            CASE WHEN regexp_full_match(r.ended_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                 THEN try_cast(r.ended_at AS TIMESTAMP) END) + INTERVAL 24 HOUR
            AND try_cast(r.started_at AS TIMESTAMP) IS NOT NULL AND try_cast(r.ended_at AS TIMESTAMP) IS NOT NULL,
            false) AS is_late
    FROM ranked r JOIN cur c ON c.ride_id = r.ride_id
)
"""
TRIP_LANDING_QUALITY = """
SELECT source_file, count(*) AS rows, min(landed_at) AS first_landed_at,
    count(*) FILTER (WHERE is_repeat) AS repeat_rows, count(*) FILTER (WHERE is_outdated) AS outdated_rows,
    count(*) FILTER (WHERE is_late) AS late_rows
FROM flagged GROUP BY source_file
"""
REBUILD_TRIP_MONTH = "SELECT * FROM typed WHERE strftime(started_at, '%Y-%m') = '2026-04'"
FEED_STATES = """
docs AS (
    SELECT snapshot_id, fetched_at, row_number() OVER (ORDER BY fetched_at, snapshot_id) AS doc_seq FROM station_feed
),
states AS (
    SELECT d.doc_seq, d.snapshot_id, d.fetched_at, e.station_id, max(e.station_name) AS station_name,
        max(e.capacity) AS capacity
    FROM (
        SELECT snapshot_id, el ->> 'short_name' AS station_id, el ->> 'name' AS station_name,
            nullif(CAST(el ->> 'capacity' AS BIGINT), 0) AS capacity
        FROM (SELECT snapshot_id, unnest(json_extract(body, '$.data.stations[*]')) AS el FROM station_feed)
    ) e JOIN docs d ON d.snapshot_id = e.snapshot_id
    WHERE e.station_id IS NOT NULL
    GROUP BY ALL
)
"""
STATION_CAPACITY_HISTORY = """
WITH """ + FEED_STATES.strip() + """,
marked AS (
    SELECT *, CASE WHEN lag(doc_seq) OVER w IS NULL OR lag(doc_seq) OVER w <> doc_seq - 1
                     OR lag(station_name) OVER w IS DISTINCT FROM station_name
                     OR lag(capacity) OVER w IS DISTINCT FROM capacity THEN 1 ELSE 0 END AS starts
    FROM states WINDOW w AS (PARTITION BY station_id ORDER BY doc_seq)
),
runs AS (
    SELECT *, sum(starts) OVER (PARTITION BY station_id ORDER BY doc_seq ROWS UNBOUNDED PRECEDING) AS run FROM marked
),
versions AS (
    SELECT station_id, run, min(doc_seq) AS first_seq, max(doc_seq) AS last_seq,
        max(station_name) AS station_name, max(capacity) AS capacity
    FROM runs GROUP BY station_id, run
)
SELECT v.station_id, f.fetched_at AS valid_from, t.fetched_at AS valid_to, v.station_name, v.capacity,
    t.fetched_at IS NULL AS is_current
FROM versions v JOIN docs f ON f.doc_seq = v.first_seq LEFT JOIN docs t ON t.doc_seq = v.last_seq + 1
"""
FEED_SNAPSHOT_CHANGES = """
WITH """ + FEED_STATES.strip() + """,
paired AS (
    SELECT coalesce(n.doc_seq, b.doc_seq) AS doc_seq, coalesce(n.station_id, b.station_id) AS station_id,
        n.station_id IS NOT NULL AS listed_now, b.station_id IS NOT NULL AS listed_before,
        b.capacity AS old_capacity, n.capacity AS new_capacity
    FROM (SELECT doc_seq, station_id, capacity FROM states) n
    FULL JOIN (SELECT doc_seq + 1 AS doc_seq, station_id, capacity FROM states) b
        ON b.doc_seq = n.doc_seq AND b.station_id = n.station_id
)
SELECT d.snapshot_id, p.station_id,
    CASE WHEN NOT p.listed_before THEN 'added' WHEN NOT p.listed_now THEN 'removed'
         ELSE 'capacity_changed' END AS change,
    p.old_capacity, p.new_capacity
FROM paired p JOIN docs d ON d.doc_seq = p.doc_seq
WHERE d.doc_seq > 1
  AND (NOT p.listed_now OR NOT p.listed_before OR p.old_capacity IS DISTINCT FROM p.new_capacity)
"""


# Daily typed trips as a named subquery, for the statements below.
DAILY_TRIPS_TABLE = "(SELECT CAST(started_at AS DATE) AS trip_date, count(*) AS trip_count FROM typed GROUP BY ALL)"
DEMAND_BY_TIME_TABLE = f"({DEMAND_BY_TIME.strip()})"

# Columns declared unique: (table name, column, layer holding the table).
UNIQUE_COLUMNS = (
    ("typed_trips", "ride_id", "typed"),
    ("zones", "borough", "zone_polys"),
    ("station_id_mapping", "station_id", "mapping"),
    ("trip_facts", "ride_id", "facts"),
    ("station_dim", "station_id", "dim"),
    ("station_zone", "station_id", "station_zone"),
    ("station_swing_stats", "station_id", "swing_stats"),
    ("station_demand", "station_id", "demand"),
    ("daily_trips", "trip_date", DAILY_TRIPS_TABLE),
    ("station_table", "station_id", "stations"),
)
CHECK_UNIQUE_KEYS = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST({col} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM {layer} AS t WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1"
    for table, col, layer in UNIQUE_COLUMNS
)

# Columns declared not null: (table name, columns, layer holding the table).
NOT_NULL_COLUMNS = (
    ("typed_trips", ("ride_id", "user_type", "rideable_type", "started_at", "ended_at"), "typed"),
    ("zones", ("borough", "county_geom"), "zone_polys"),
    ("station_id_mapping", ("station_id", "station_name", "canonical_station_id"), "mapping"),
    ("trip_facts", ("ride_id", "user_type", "trip_duration_minutes"), "facts"),
    ("station_dim", ("station_id", "station_name"), "dim"),
    ("station_daily_net_flow", ("station_id", "trip_date", "net_flow"), "daily_flow"),
    ("station_daily_swing", ("station_id", "event_date", "day_swing"), "swing"),
    ("station_swing_stats", ("station_id", "max_daily_swing", "avg_daily_swing", "days_observed"), "swing_stats"),
    ("station_zone", ("station_id", "borough"), "station_zone"),
    (
        "station_demand",
        ("station_id", "departures", "arrivals", "total_station_activity", "net_flow", "n_days",
         "avg_daily_station_activity", "avg_daily_net_flow"),
        "demand",
    ),
    ("demand_by_time", ("trip_count", "user_type"), DEMAND_BY_TIME_TABLE),
    ("routes", ("trip_count", "start_station_id", "end_station_id"), "routes"),
    ("daily_trips", ("trip_date", "trip_count"), DAILY_TRIPS_TABLE),
)
CHECK_NOT_NULL_COLUMNS = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) FILTER (WHERE {col} IS NULL) AS null_rows "
    f"FROM {layer} AS t"
    for table, cols, layer in NOT_NULL_COLUMNS
    for col in cols
) + "\n) WHERE null_rows > 0"

# Row counts of the six marts.
ALL_MARTS = (
    ("trip_facts", "facts"),
    ("station_dim", "dim"),
    ("station_demand", "demand"),
    ("demand_by_time", DEMAND_BY_TIME_TABLE),
    ("routes", "routes"),
    ("daily_trips", DAILY_TRIPS_TABLE),
)
BUILD_ALL_MARTS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS mart_name, count(*) AS row_count FROM {layer} AS t" for name, layer in ALL_MARTS
)

# Every data check, in report order, with the statement of its violating rows.
CHECK_STATEMENTS = (
    ("check_unique_keys", CHECK_UNIQUE_KEYS),
    ("check_not_null_columns", CHECK_NOT_NULL_COLUMNS),
    ("check_accepted_values", CHECK_ACCEPTED_VALUES),
    ("check_station_relationships", CHECK_STATION_RELATIONSHIPS),
    ("check_capacity_nulls", CHECK_CAPACITY_NULLS),
    ("check_conservation_by_bike_type", CHECK_CONSERVATION_BY_BIKE_TYPE),
    ("check_duration_bounds", CHECK_DURATION_BOUNDS),
    ("check_net_flow_identity", CHECK_NET_FLOW_IDENTITY),
    ("check_out_of_network_ids", CHECK_OUT_OF_NETWORK_IDS),
    ("check_daily_flow_grain", CHECK_DAILY_FLOW_GRAIN),
)
VALIDATE_STATION_MARTS = "SELECT check_name, failures, failures = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, (SELECT count(*) FROM ({sql.strip()})) AS failures"
    for name, sql in CHECK_STATEMENTS
) + "\n)"

# Connected networks: every node reaches its whole component over undirected
# route edges; UNION (not UNION ALL) stops the recursion once nothing is new.
NETWORK_COMPONENTS_LAYERS = """
route_edges AS (
    SELECT start_station_id AS src, end_station_id AS dst FROM routes
    WHERE trip_count >= 1 AND start_station_id <> end_station_id
    UNION
    SELECT end_station_id, start_station_id FROM routes
    WHERE trip_count >= 1 AND start_station_id <> end_station_id
),
route_nodes AS (
    SELECT start_station_id AS node FROM routes UNION SELECT end_station_id FROM routes
),
reach AS (
    WITH RECURSIVE r(node, other) AS (
        SELECT node, node FROM route_nodes
        UNION
        SELECT r.node, e.dst FROM r JOIN route_edges e ON e.src = r.other
    )
    SELECT * FROM r
)
"""
STATION_NETWORK_COMPONENTS = """
SELECT node AS station_id, min(other) AS component_id, count(*) AS component_size FROM reach GROUP BY node
"""

STATION_DAILY_STRAIN = """
SELECT f.station_id, f.trip_date, f.net_flow, h.capacity AS capacity_in_force, d.capacity AS latest_capacity,
    f.net_flow / h.capacity AS net_flow_per_dock, abs(f.net_flow) > h.capacity AS over_capacity
FROM daily_flow f
LEFT JOIN dim d ON d.station_id = f.station_id
LEFT JOIN capacity_versions h ON h.station_id = f.station_id
    AND h.valid_from < f.trip_date + INTERVAL 1 DAY
    AND (h.valid_to IS NULL OR h.valid_to >= f.trip_date + INTERVAL 1 DAY)
"""
TRIPS_UNDER_WAY = """
SELECT minute, count(*) AS trips_under_way, count(*) FILTER (WHERE rideable_type = 'electric_bike') AS electric_under_way
FROM (SELECT rideable_type, started_at, ended_at,
          unnest(generate_series(date_trunc('minute', started_at), ended_at, INTERVAL 1 MINUTE)) AS minute
      FROM facts)
WHERE minute >= started_at AND minute < ended_at GROUP BY minute
"""
STATION_DEPARTURE_SURGES = """
SELECT s.station_id, s.surge_start, s.surge_end, s.departures,
    (SELECT count(*) FROM facts a WHERE a.end_station_id = s.station_id AND a.ended_at BETWEEN s.surge_start AND s.surge_end) AS arrivals
FROM (SELECT station_id, min(started_at) AS surge_start, max(started_at) AS surge_end, count(*) AS departures
      FROM (SELECT station_id, started_at, sum(fresh) OVER (PARTITION BY station_id ORDER BY started_at, ride_id) AS run
            FROM (SELECT start_station_id AS station_id, started_at, ride_id,
                      CASE WHEN started_at - lag(started_at) OVER (PARTITION BY start_station_id ORDER BY started_at, ride_id)
                                <= INTERVAL 2 MINUTE THEN 0 ELSE 1 END AS fresh
                  FROM facts WHERE start_station_id IS NOT NULL))
      GROUP BY station_id, run HAVING count(*) >= 10) s
"""
STATION_FLOW_SHIFTS_LAYERS = """
series AS (
    SELECT d.station_id, d.day, coalesce(f.net_flow, 0) AS x, row_number() OVER (PARTITION BY d.station_id ORDER BY d.day) AS i
    FROM (SELECT station_id, CAST(unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY)) AS DATE) AS day
          FROM daily_flow GROUP BY station_id) d
    LEFT JOIN daily_flow f ON f.station_id = d.station_id AND f.trip_date = d.day
),
rises AS (
    -- What each day adds to U once it moves before the split: its pairs with later days, less those with earlier ones.
    SELECT a.station_id, a.i, sum(CASE WHEN b.i > a.i THEN sign(b.x - a.x) ELSE -sign(a.x - b.x) END) AS u
    FROM series a JOIN series b ON b.station_id = a.station_id AND b.i <> a.i GROUP BY ALL
),
splits AS (
    SELECT station_id, i AS t, sum(u) OVER (PARTITION BY station_id ORDER BY i) AS u,
        count(*) OVER (PARTITION BY station_id) AS n FROM rises
),
best AS (
    SELECT *, 2 * exp(-6.0 * u * u / (CAST(n AS DOUBLE) ** 3 + n * n)) AS p FROM splits WHERE t < n
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY abs(u) DESC, t) = 1
)
"""
STATION_FLOW_SHIFTS = """
SELECT s.station_id, min(s.day) FILTER (WHERE s.i = b.t + 1) AS shift_date,
    median(s.x) FILTER (WHERE s.i <= b.t) AS median_before, median(s.x) FILTER (WHERE s.i > b.t) AS median_after, any_value(b.p) AS p_value
FROM series s JOIN best b ON b.station_id = s.station_id WHERE b.p <= 0.001 GROUP BY s.station_id
"""
LIKELY_STATION_OUTAGES_LAYERS = """
hour_events AS (
    SELECT start_station_id AS station_id, 'no_departures' AS kind, date_trunc('hour', started_at) AS h FROM facts
    WHERE start_station_id IS NOT NULL
    UNION ALL
    SELECT end_station_id, 'no_arrivals', date_trunc('hour', ended_at) FROM facts WHERE end_station_id IS NOT NULL
),
weekdays AS (
    SELECT dayofweek(day) AS dow, count(*) AS dates
    FROM (SELECT unnest(generate_series(min(h)::DATE, max(h)::DATE, INTERVAL 1 DAY)) AS day FROM hour_events) GROUP BY ALL
),
usual AS (
    SELECT station_id, kind, w.dow, hr, n / dates AS rate
    FROM (SELECT station_id, kind, dayofweek(h) AS dow, hour(h) AS hr, count(*) AS n FROM hour_events GROUP BY ALL) e
    JOIN weekdays w ON w.dow = e.dow
),
spells AS (
    SELECT station_id, kind, lag(h) OVER (PARTITION BY station_id, kind ORDER BY h) + INTERVAL 1 HOUR AS begun, h AS ended
    FROM (SELECT DISTINCT * FROM hour_events)
)
"""
LIKELY_STATION_OUTAGES = """
SELECT s.station_id, s.kind, s.begun AS spell_start, count(DISTINCT s.h) AS hours, sum(u.rate) AS missed_trips
FROM (SELECT station_id, kind, begun, unnest(generate_series(begun, ended - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS h
      FROM spells WHERE begun < ended) s
LEFT JOIN usual u ON u.station_id = s.station_id AND u.kind = s.kind AND u.dow = dayofweek(s.h) AND u.hr = hour(s.h)
GROUP BY ALL HAVING sum(u.rate) >= 10
"""
BUILD_DEMAND_CUBE = """
SELECT place_level, borough, station_id, day_of_week, trip_hour, count(*) AS departures, median(trip_duration_minutes) AS median_duration_minutes
FROM (SELECT 'network' AS place_level, NULL AS borough, NULL AS station_id, day_of_week, trip_hour, trip_duration_minutes FROM facts
      UNION ALL
      SELECT 'zone', z.borough, NULL, day_of_week, trip_hour, trip_duration_minutes
      FROM facts f LEFT JOIN station_zone z ON z.station_id = f.start_station_id WHERE f.start_station_id IS NOT NULL
      UNION ALL
      SELECT 'station', z.borough, f.start_station_id, day_of_week, trip_hour, trip_duration_minutes
      FROM facts f LEFT JOIN station_zone z ON z.station_id = f.start_station_id WHERE f.start_station_id IS NOT NULL)
GROUP BY GROUPING SETS ((place_level, borough, station_id), (place_level, borough, station_id, day_of_week),
    (place_level, borough, station_id, trip_hour), (place_level, borough, station_id, day_of_week, trip_hour))
"""

# Reference statement of each job, keyed by job name. Feed history and the
# change list read only the feed, so they carry their own WITH clause.
STATEMENTS = {
    "ingest_trip_records": with_layers(INGEST_TRIP_RECORDS),
    "invalid_trip_rows": with_layers(INVALID_TRIP_ROWS),
    "refresh_station_info": with_layers(REFRESH_STATION_INFO),
    "load_service_zones": with_layers(LOAD_SERVICE_ZONES),
    "station_id_mapping": with_layers(STATION_ID_MAPPING),
    "enriched_trips": with_layers(ENRICHED_TRIPS),
    "build_trip_facts": with_layers(TRIP_FACTS),
    "build_station_dim": with_layers(STATION_DIM),
    "station_departures": with_layers(STATION_DEPARTURES),
    "station_arrivals": with_layers(STATION_ARRIVALS),
    "station_daily_net_flow": with_layers(STATION_DAILY_NET_FLOW),
    "station_daily_swing": with_layers(STATION_DAILY_SWING),
    "station_swing_stats": with_layers(STATION_SWING_STATS),
    "station_zone": with_layers(STATION_ZONE),
    "station_demand_flows": with_layers(STATION_DEMAND_FLOWS),
    "station_demand_ratios": with_layers(STATION_DEMAND_RATIOS),
    "build_station_demand": with_layers(STATION_DEMAND),
    "build_demand_by_time": with_layers(DEMAND_BY_TIME),
    "build_routes": with_layers(ROUTES),
    "build_daily_trips": with_layers(DAILY_TRIPS),
    "check_unique_keys": with_layers(CHECK_UNIQUE_KEYS),
    "check_not_null_columns": with_layers(CHECK_NOT_NULL_COLUMNS),
    "build_all_marts": with_layers(BUILD_ALL_MARTS),
    "validate_station_marts": with_layers(VALIDATE_STATION_MARTS),
    "check_accepted_values": with_layers(CHECK_ACCEPTED_VALUES),
    "check_conservation_by_bike_type": with_layers(CHECK_CONSERVATION_BY_BIKE_TYPE),
    "check_duration_bounds": with_layers(CHECK_DURATION_BOUNDS),
    "check_out_of_network_ids": with_layers(CHECK_OUT_OF_NETWORK_IDS),
    "check_daily_flow_grain": with_layers(CHECK_DAILY_FLOW_GRAIN),
    "check_capacity_nulls": with_layers(CHECK_CAPACITY_NULLS),
    "check_net_flow_identity": with_layers(CHECK_NET_FLOW_IDENTITY),
    "check_station_relationships": with_layers(CHECK_STATION_RELATIONSHIPS),
    "top_stations": with_layers(TOP_STATIONS),
    "top_routes": with_layers(TOP_ROUTES),
    "imbalance_leaders": with_layers(IMBALANCE_LEADERS),
    "imbalance_distribution": with_layers(IMBALANCE_DISTRIBUTION),
    "chronic_imbalance": with_layers(CHRONIC_IMBALANCE),
    "peak_day_watchlist": with_layers(PEAK_DAY_WATCHLIST),
    "peak_day_outliers": with_layers(PEAK_DAY_OUTLIERS),
    "persistent_strain": with_layers(PERSISTENT_STRAIN),
    "capacity_strain": with_layers(CAPACITY_STRAIN),
    "station_hourly_demand": with_layers(STATION_HOURLY_DEMAND),
    "zone_hourly_demand": with_layers(ZONE_HOURLY_DEMAND),
    "zone_demand": with_layers(ZONE_DEMAND),
    "rider_type_summary": with_layers(RIDER_TYPE_SUMMARY),
    "casual_heavy_stations": with_layers(CASUAL_HEAVY_STATIONS),
    "bike_type_mix": with_layers(BIKE_TYPE_MIX),
    "duration_profile": with_layers(DURATION_PROFILE),
    "endpoint_profile": with_layers(ENDPOINT_PROFILE),
    "id_resolution_summary": with_layers(ID_RESOLUTION_SUMMARY),
    "id_resolution_impact": with_layers(ID_RESOLUTION_IMPACT, ID_RESOLUTION_IMPACT_LAYERS),
    "network_reconciliation": with_layers(NETWORK_RECONCILIATION),
    "monthly_station_flow": with_layers(MONTHLY_STATION_FLOW),
    "station_hourly_net_flow": with_layers(STATION_HOURLY_NET_FLOW),
    "route_pair_asymmetry": with_layers(ROUTE_PAIR_ASYMMETRY),
    "zone_flow_matrix": with_layers(ZONE_FLOW_MATRIX),
    "area_trip_volume": with_layers(AREA_TRIP_VOLUME),
    "station_dock_shortfall": with_layers(STATION_DOCK_SHORTFALL),
    "station_feed_reconciliation": with_layers(STATION_FEED_RECONCILIATION),
    "station_merge_candidates": with_layers(STATION_MERGE_CANDIDATES),
    "station_observation_gaps": with_layers(STATION_OBSERVATION_GAPS),
    "station_daily_strain": with_layers(STATION_DAILY_STRAIN, f"capacity_versions AS (\n{STATION_CAPACITY_HISTORY.strip()}\n)"),
    "trips_under_way": with_layers(TRIPS_UNDER_WAY),
    "station_departure_surges": with_layers(STATION_DEPARTURE_SURGES),
    "station_flow_shifts": with_layers(STATION_FLOW_SHIFTS, STATION_FLOW_SHIFTS_LAYERS),
    "likely_station_outages": with_layers(LIKELY_STATION_OUTAGES, LIKELY_STATION_OUTAGES_LAYERS),
    "build_demand_cube": with_layers(BUILD_DEMAND_CUBE),
    "heavy_hitter_routes": with_layers(HEAVY_HITTER_ROUTES),
    "station_network_components": with_layers(STATION_NETWORK_COMPONENTS, NETWORK_COMPONENTS_LAYERS),
    "trip_landing_quality": with_layers(TRIP_LANDING_QUALITY, TRIP_LANDING_QUALITY_LAYERS),
    "rebuild_trip_month": with_layers(REBUILD_TRIP_MONTH),
    "station_capacity_history": STATION_CAPACITY_HISTORY,
    "feed_snapshot_changes": FEED_SNAPSHOT_CHANGES,
    "upsert_trip_records": with_layers(INGEST_TRIP_RECORDS),
    "stream_trip_records": with_layers(INGEST_TRIP_RECORDS),
    "stream_daily_trip_counts": with_layers(DAILY_TRIPS),
    "stream_station_daily_flow": with_layers(STATION_DAILY_NET_FLOW),
    "stream_station_daily_swing": with_layers(STATION_DAILY_SWING),
}
