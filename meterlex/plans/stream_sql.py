"""Expected-result SQL (DuckDB dialect) for the final tables of the streaming and
incremental jobs: once every row has arrived, each equals a batch result."""

from meterlex.plans import trip_sql, word_sql

STREAMING_CLEAN_TRIPS = trip_sql.CLEAN_TRIPS

STREAMING_VENDOR_MONTH_EARNINGS = trip_sql.EARNINGS_PER_MILE_MONTHLY

STREAMING_CANCELED_COUNTS = (
    trip_sql.CLEAN
    + """
SELECT vendor_id, month, count(*) AS canceled_trips FROM clean
WHERE pickup_ts = dropoff_ts AND trip_distance = 0 AND pu_location_id = do_location_id
GROUP BY vendor_id, month"""
)

STREAMING_HOURLY_ZONE_DEMAND = """
SELECT date_trunc('hour', pickup_ts) AS window_start, pu_location_id,
       count(*) AS trips, sum(total_amount) AS amount
FROM taxi_trips GROUP BY ALL"""

STREAMING_TRIP_QUARANTINE = trip_sql.VALIDATE_TRIPS_QUARANTINE

STREAMING_DEDUPE_TRIPS = "SELECT DISTINCT * FROM taxi_trips"

STREAMING_WORD_COUNTS = word_sql.WORD_COUNTS

VENDOR_MONTH_SUMMARY_UPSERT = (
    trip_sql.CLEAN
    + """
SELECT vendor_id, month, count(*) AS trips, sum(total_amount) AS gains, sum(trip_distance) AS distance,
       count(*) FILTER (WHERE trip_distance > 0) AS moving_trips,
       sum(total_amount) FILTER (WHERE trip_distance > 0) AS moving_gains,
       sum(trip_distance) FILTER (WHERE trip_distance > 0) AS moving_distance,
       count(*) FILTER (WHERE pickup_ts = dropoff_ts AND trip_distance = 0
                        AND pu_location_id = do_location_id) AS canceled_trips
FROM clean GROUP BY vendor_id, month"""
)

STREAMING_VENDOR_SILENCE = """
WITH sent AS (SELECT DISTINCT vendor_id, pickup_ts FROM taxi_trips WHERE vendor_id IS NOT NULL AND year(pickup_ts) = 2023),
gaps AS (SELECT vendor_id, pickup_ts AS last_ts, pickup_ts + INTERVAL 24 HOUR AS alert_ts,
                lead(pickup_ts) OVER (PARTITION BY vendor_id ORDER BY pickup_ts) AS next_ts FROM sent)
SELECT * FROM gaps WHERE coalesce(next_ts, (SELECT max(pickup_ts) FROM sent)) > alert_ts"""
