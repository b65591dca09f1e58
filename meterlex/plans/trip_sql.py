"""Expected-result SQL (DuckDB dialect): what each trip query returns.

Each constant is a complete query over the raw tables ``taxi_trips`` and
``taxi_zones``; tests run it in DuckDB and compare with the Spark job of the same
name. The SQL follows the definitions directly (row by row, no shared aggregate),
so it checks the Spark design rather than repeating it.
"""

# Raw trips with the month of their file label.
LABELLED = """
labelled AS (
  SELECT *, CAST(regexp_extract(source_file, '_([0-9]{4})-([0-9]{2})\\.parquet', 2) AS INTEGER) AS month,
         CAST(regexp_extract(source_file, '_([0-9]{4})-([0-9]{2})\\.parquet', 1) AS INTEGER) AS file_year
  FROM taxi_trips
)"""

# The five repairs, each step seeing the previous one.
CLEAN = (
    "WITH"
    + LABELLED
    + """,
step1 AS (SELECT * REPLACE (CASE WHEN payment_type = 0 THEN 2 ELSE payment_type END AS payment_type) FROM labelled),
step2 AS (SELECT * REPLACE (CASE WHEN payment_type = 3 THEN 0.0 ELSE total_amount END AS total_amount) FROM step1),
step3 AS (SELECT * REPLACE (CASE WHEN total_amount < 0 THEN -total_amount ELSE total_amount END AS total_amount) FROM step2),
step4 AS (SELECT * REPLACE (CASE WHEN pickup_ts > dropoff_ts THEN dropoff_ts ELSE pickup_ts END AS pickup_ts,
                            CASE WHEN pickup_ts > dropoff_ts THEN pickup_ts ELSE dropoff_ts END AS dropoff_ts) FROM step3),
clean AS (
  SELECT vendor_id, pickup_ts, dropoff_ts,
         CASE WHEN pickup_ts = dropoff_ts THEN 0.0 ELSE trip_distance END AS trip_distance,
         pu_location_id,
         CASE WHEN pickup_ts = dropoff_ts THEN pu_location_id ELSE do_location_id END AS do_location_id,
         payment_type, total_amount, source_file, month
  FROM step4
)"""
)

CLEAN_TRIPS = CLEAN + "\nSELECT * FROM clean"

MOVING_TRIPS = CLEAN + "\nSELECT * FROM clean WHERE trip_distance > 0"

CANCELED_TRIPS = (
    CLEAN
    + """
SELECT * FROM clean
WHERE pickup_ts = dropoff_ts AND trip_distance = 0 AND pu_location_id = do_location_id"""
)

CARD_SURCHARGE = (
    CLEAN
    + """
SELECT * REPLACE (CASE WHEN payment_type = 1
                       THEN CAST(round(CAST(total_amount AS DECIMAL(18,2)) * 1.02, 2) AS DOUBLE)
                       ELSE total_amount END AS total_amount)
FROM clean"""
)

_EARNINGS = """,
earnings AS (
  SELECT vendor_id, month, sum(total_amount) AS gains, sum(trip_distance) AS distance,
         sum(total_amount) / NULLIF(sum(trip_distance), 0) AS gain_per_mile
  FROM clean WHERE trip_distance > 0 GROUP BY vendor_id, month
),
vendor_avg AS (SELECT vendor_id, avg(gain_per_mile) AS vendor_avg FROM earnings GROUP BY vendor_id),
overall AS (SELECT avg(gain_per_mile) AS overall_avg FROM earnings),
above AS (SELECT v.vendor_id, v.vendor_avg, o.overall_avg FROM vendor_avg v, overall o
          WHERE v.vendor_avg > o.overall_avg),
above_trips AS (SELECT * FROM clean WHERE vendor_id IN (SELECT vendor_id FROM above)),
canceled_monthly AS (
  SELECT vendor_id, month, count(*) AS canceled_trips FROM above_trips
  WHERE pickup_ts = dropoff_ts AND trip_distance = 0 AND pu_location_id = do_location_id
  GROUP BY vendor_id, month
),
totals AS (
  SELECT vendor_id, sum(total_amount) AS gains, sum(trip_distance) AS distance,
         sum(total_amount) / NULLIF(sum(trip_distance), 0) AS gain_per_mile
  FROM clean GROUP BY vendor_id
),
monthly_totals AS (
  SELECT vendor_id, month, sum(total_amount) AS gains, sum(trip_distance) AS distance,
         sum(total_amount) / NULLIF(sum(trip_distance), 0) AS gain_per_mile
  FROM clean GROUP BY vendor_id, month
)"""

EARNINGS = CLEAN + _EARNINGS

EARNINGS_PER_MILE_MONTHLY = EARNINGS + "\nSELECT * FROM earnings"

EARNINGS_REPORT = (
    EARNINGS
    + """
SELECT CAST(row_number() OVER (ORDER BY vendor_id ASC NULLS FIRST, month) AS INTEGER) AS position,
       vendor_id, month, gain_per_mile FROM earnings"""
)

OVERALL_AVG_EARNINGS = EARNINGS + "\nSELECT overall_avg FROM overall"

VENDOR_AVG_EARNINGS = EARNINGS + "\nSELECT * FROM vendor_avg"

VENDOR_VS_OVERALL = (
    EARNINGS + "\nSELECT v.vendor_id, v.vendor_avg, o.overall_avg FROM vendor_avg v, overall o"
)

ABOVE_AVERAGE_VENDORS = EARNINGS + "\nSELECT * FROM above"

TRIPS_OF_ABOVE_AVERAGE_VENDORS = EARNINGS + "\nSELECT * FROM above_trips"

CANCELED_TRIPS_MONTHLY = EARNINGS + "\nSELECT * FROM canceled_monthly"

AVG_MONTHLY_CANCELLATIONS = (
    EARNINGS
    + "\nSELECT vendor_id, avg(canceled_trips) AS avg_monthly_canceled FROM canceled_monthly GROUP BY vendor_id"
)

CANCELLATION_RATE_MONTHLY = (
    EARNINGS
    + """
SELECT vendor_id, month, count(*) AS trips,
       count(*) FILTER (WHERE pickup_ts = dropoff_ts AND trip_distance = 0
                        AND pu_location_id = do_location_id) AS canceled_trips,
       count(*) FILTER (WHERE pickup_ts = dropoff_ts AND trip_distance = 0
                        AND pu_location_id = do_location_id) / count(*) AS rate
FROM above_trips GROUP BY vendor_id, month"""
)

VENDOR_TOTALS = EARNINGS + "\nSELECT * FROM totals"

VENDOR_MONTHLY_TOTALS = EARNINGS + "\nSELECT * FROM monthly_totals"

RANK_VENDORS = (
    EARNINGS
    + """
SELECT CAST(row_number() OVER (ORDER BY gain_per_mile DESC NULLS LAST, vendor_id ASC NULLS FIRST) AS INTEGER)
         AS position, vendor_id, gain_per_mile
FROM totals"""
)

RANK_VENDORS_MONTHLY = (
    EARNINGS
    + """
SELECT CAST(row_number() OVER (ORDER BY month, gain_per_mile DESC NULLS LAST, vendor_id ASC NULLS FIRST)
            AS INTEGER) AS position, vendor_id, month, gain_per_mile
FROM monthly_totals"""
)

TOP_VENDORS_BY_DISTANCE = (
    EARNINGS
    + """,
kept AS (SELECT * FROM totals ORDER BY distance DESC NULLS LAST, vendor_id ASC NULLS FIRST LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY gain_per_mile DESC NULLS LAST, vendor_id ASC NULLS FIRST) AS INTEGER)
         AS position, vendor_id, gains, distance, gain_per_mile
FROM kept"""
)

TOP_VENDORS_BY_DISTANCE_MONTHLY = (
    EARNINGS
    + """,
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY month
                                 ORDER BY distance DESC NULLS LAST, vendor_id ASC NULLS FIRST) AS d
    FROM monthly_totals) WHERE d <= 10
)
SELECT month,
       CAST(row_number() OVER (PARTITION BY month
                               ORDER BY gain_per_mile DESC NULLS LAST, vendor_id ASC NULLS FIRST) AS INTEGER)
         AS position, vendor_id, gains, distance, gain_per_mile
FROM kept"""
)


def _five_reports(source: str, month_type: str) -> str:
    """The five stacked reports over a CTE chain that defines ``clean``."""
    return (
        source
        + _EARNINGS
        + f"""
SELECT 'earnings' AS report, vendor_id, CAST(month AS {month_type}) AS month, gain_per_mile AS value FROM earnings
UNION ALL
SELECT 'canceled', vendor_id, CAST(month AS {month_type}), CAST(canceled_trips AS DOUBLE) FROM canceled_monthly
UNION ALL
SELECT 'avg_canceled', vendor_id, CAST(NULL AS {month_type}), avg(canceled_trips) FROM canceled_monthly GROUP BY vendor_id
UNION ALL
SELECT 'rank_year', vendor_id, CAST(NULL AS {month_type}), gain_per_mile FROM totals
UNION ALL
SELECT 'rank_month', vendor_id, CAST(month AS {month_type}), gain_per_mile FROM monthly_totals"""
    )


_SURCHARGED_CLEAN = (
    CLEAN.replace("clean AS (", "cleaned AS (", 1)
    + """,
clean AS (
  SELECT * REPLACE (CASE WHEN payment_type = 1
                         THEN CAST(round(CAST(total_amount AS DECIMAL(18,2)) * 1.02, 2) AS DOUBLE)
                         ELSE total_amount END AS total_amount)
  FROM cleaned
)"""
)

_RAW_MONTHS = (
    "WITH"
    + LABELLED
    + """,
clean AS (
  SELECT vendor_id, pickup_ts, dropoff_ts, trip_distance, pu_location_id, do_location_id,
         payment_type, total_amount, source_file,
         CASE month WHEN 2 THEN 'february' WHEN 9 THEN 'september' END AS month
  FROM labelled WHERE source_file IN ('taxi_2023-02.parquet', 'taxi_2023-09.parquet')
)"""
)

_RAW_MONTHS_SURCHARGED = (
    _RAW_MONTHS.replace("clean AS (", "raw AS (", 1)
    + """,
clean AS (
  SELECT * REPLACE (CASE WHEN payment_type = 1
                         THEN CAST(round(CAST(total_amount AS DECIMAL(18,2)) * 1.02, 2) AS DOUBLE)
                         ELSE total_amount END AS total_amount)
  FROM raw
)"""
)

TRIP_REPORTS_CLEANED = _five_reports(CLEAN, "INTEGER")
TRIP_REPORTS_CLEANED_SURCHARGE = _five_reports(_SURCHARGED_CLEAN, "INTEGER")
TRIP_REPORTS_RAW_MONTHS = _five_reports(_RAW_MONTHS, "VARCHAR")
TRIP_REPORTS_RAW_SURCHARGE = _five_reports(_RAW_MONTHS_SURCHARGED, "VARCHAR")

SURCHARGE_IMPACT_BY_VENDOR = (
    CLEAN
    + """,
priced AS (
  SELECT *, CASE WHEN payment_type = 1
                 THEN CAST(round(CAST(total_amount AS DECIMAL(18,2)) * 1.02, 2) AS DOUBLE)
                 ELSE total_amount END AS after_amount
  FROM clean
),
e_before AS (SELECT vendor_id, month, sum(total_amount) / NULLIF(sum(trip_distance), 0) AS r
             FROM priced WHERE trip_distance > 0 GROUP BY vendor_id, month),
e_after AS (SELECT vendor_id, month, sum(after_amount) / NULLIF(sum(trip_distance), 0) AS r
            FROM priced WHERE trip_distance > 0 GROUP BY vendor_id, month),
a_before AS (SELECT vendor_id FROM e_before GROUP BY vendor_id
             HAVING avg(r) > (SELECT avg(r) FROM e_before)),
a_after AS (SELECT vendor_id FROM e_after GROUP BY vendor_id
            HAVING avg(r) > (SELECT avg(r) FROM e_after))
SELECT p.vendor_id, sum(total_amount) AS gains, sum(after_amount) AS surcharged_gains,
       count(*) FILTER (WHERE payment_type = 1) AS card_trips,
       bool_or(EXISTS (SELECT 1 FROM a_before b WHERE b.vendor_id IS NOT DISTINCT FROM p.vendor_id)) AS above_before,
       bool_or(EXISTS (SELECT 1 FROM a_after b WHERE b.vendor_id IS NOT DISTINCT FROM p.vendor_id)) AS above_after
FROM priced p GROUP BY p.vendor_id"""
)

TRIP_DEFECT_PROFILE = (
    "WITH"
    + LABELLED
    + """
SELECT source_file, month, count(*) AS rows,
  count(*) FILTER (WHERE payment_type = 0) AS payment_zero,
  count(*) FILTER (WHERE payment_type = 3) AS no_charge,
  count(*) FILTER (WHERE total_amount < 0) AS negative_amount,
  count(*) FILTER (WHERE pickup_ts > dropoff_ts) AS reversed_times,
  count(*) FILTER (WHERE pickup_ts = dropoff_ts) AS zero_duration,
  count(*) FILTER (WHERE trip_distance = 0 AND pickup_ts <> dropoff_ts) AS zero_distance_moving,
  count(*) FILTER (WHERE pickup_ts = dropoff_ts AND trip_distance = 0
                   AND pu_location_id = do_location_id) AS canceled_raw,
  count(*) FILTER (WHERE NOT (year(pickup_ts) = file_year AND month(pickup_ts) = month)) AS late_label,
  count(*) FILTER (WHERE vendor_id IS NULL) AS null_vendor
FROM labelled GROUP BY source_file, month"""
)

DEDUPE_TRIPS = """
SELECT *, count(*) AS copies FROM taxi_trips GROUP BY ALL"""

LATE_TRIPS_BY_FILE = (
    "WITH"
    + LABELLED
    + """,
bounds AS (SELECT *, make_timestamp(file_year, month, 1, 0, 0, 0) AS m_start,
                  make_timestamp(file_year, month, 1, 0, 0, 0) + INTERVAL 1 MONTH AS m_end FROM labelled)
SELECT source_file, month, count(*) AS rows,
       count(*) FILTER (WHERE pickup_ts < m_start) AS before,
       count(*) FILTER (WHERE pickup_ts >= m_end) AS after,
       count(*) FILTER (WHERE year(pickup_ts) <> file_year) AS far,
       (count(*) FILTER (WHERE pickup_ts < m_start) + count(*) FILTER (WHERE pickup_ts >= m_end)) / count(*)
         AS share_outside
FROM bounds GROUP BY source_file, month"""
)

EARNINGS_BY_PICKUP_MONTH = (
    CLEAN
    + """
SELECT vendor_id, CAST(year(pickup_ts) AS INTEGER) AS pickup_year, CAST(month(pickup_ts) AS INTEGER) AS pickup_month,
       sum(total_amount) AS gains, sum(trip_distance) AS distance,
       sum(total_amount) / NULLIF(sum(trip_distance), 0) AS gain_per_mile
FROM clean WHERE trip_distance > 0 GROUP BY ALL"""
)

ZONE_EARNINGS_MONTHLY = (
    CLEAN
    + """
SELECT z.borough, c.month, count(*) AS trips, sum(total_amount) AS gains, sum(trip_distance) AS distance,
       sum(total_amount) / NULLIF(sum(trip_distance), 0) AS gain_per_mile
FROM clean c LEFT JOIN taxi_zones z ON z.location_id = c.pu_location_id
WHERE trip_distance > 0 GROUP BY z.borough, c.month"""
)

BOROUGH_FLOW_MATRIX = (
    CLEAN
    + """
SELECT f.borough AS from_borough, t.borough AS to_borough, count(*) AS trips,
       sum(total_amount) AS gains, sum(trip_distance) AS distance
FROM clean c
LEFT JOIN taxi_zones f ON f.location_id = c.pu_location_id
LEFT JOIN taxi_zones t ON t.location_id = c.do_location_id
GROUP BY f.borough, t.borough"""
)

HOURLY_DEMAND_PROFILE = (
    CLEAN
    + """
SELECT CAST(isodow(pickup_ts) AS INTEGER) AS weekday, CAST(hour(pickup_ts) AS INTEGER) AS hour,
       count(*) AS trips, avg(trip_distance) AS avg_distance, avg(total_amount) AS avg_amount
FROM clean GROUP BY ALL"""
)

DAILY_TRIP_SERIES = (
    CLEAN
    + """,
daily AS (SELECT CAST(pickup_ts AS DATE) AS day, count(*) AS trips, sum(total_amount) AS gains
          FROM clean GROUP BY ALL)
SELECT day, trips, gains,
       CAST(sum(trips) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT)
         AS trips_7d
FROM daily"""
)

PAYMENT_MIX_MONTHLY = (
    CLEAN
    + """
SELECT vendor_id, month, count(*) AS trips,
       count(*) FILTER (WHERE payment_type = 1) AS card,
       count(*) FILTER (WHERE payment_type = 2) AS cash,
       count(*) FILTER (WHERE payment_type = 3) AS no_charge,
       count(*) FILTER (WHERE payment_type = 4) AS dispute,
       count(*) FILTER (WHERE payment_type IS NULL OR payment_type NOT IN (1, 2, 3, 4)) AS other,
       count(*) FILTER (WHERE payment_type = 1) / count(*) AS card_share
FROM clean GROUP BY ALL"""
)

VENDOR_RANK_CHANGES = (
    EARNINGS
    + """,
ranked AS (
  SELECT vendor_id, month, gain_per_mile,
         CAST(row_number() OVER (PARTITION BY month ORDER BY gain_per_mile DESC NULLS LAST, vendor_id) AS INTEGER) AS rank
  FROM earnings WHERE vendor_id IS NOT NULL
)
SELECT r.vendor_id, r.month, r.gain_per_mile, r.rank, p.rank AS prev_rank, p.rank - r.rank AS change
FROM ranked r LEFT JOIN ranked p ON p.vendor_id = r.vendor_id AND p.month = r.month - 1"""
)

VALIDATE_TRIPS_QUARANTINE = (
    "WITH"
    + LABELLED
    + """,
checked AS (
  SELECT pickup_ts, vendor_id, source_file,
    list_filter([
      CASE WHEN vendor_id IS NULL THEN 'null_vendor' END,
      CASE WHEN dropoff_ts IS NULL THEN 'null_dropoff' END,
      CASE WHEN trip_distance IS NULL THEN 'null_distance' END,
      CASE WHEN total_amount IS NULL THEN 'null_amount' END,
      CASE WHEN payment_type IS NULL THEN 'null_payment' END,
      CASE WHEN trip_distance < 0 THEN 'negative_distance' END,
      CASE WHEN payment_type NOT IN (0, 1, 2, 3, 4, 5, 6) THEN 'unknown_payment' END,
      CASE WHEN NOT coalesce(year(pickup_ts) = file_year AND month(pickup_ts) = month, false)
           THEN 'outside_file_month' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM labelled
)
SELECT pickup_ts, vendor_id, source_file, reasons, len(reasons) = 0 AS valid FROM checked"""
)

VENDOR_CUMULATIVE_EARNINGS = (
    EARNINGS
    + """
SELECT vendor_id, month, gains,
       sum(gains) OVER w AS cum_gains, sum(distance) OVER w AS cum_distance,
       sum(gains) OVER w / NULLIF(sum(distance) OVER w, 0) AS cum_gain_per_mile
FROM monthly_totals
WINDOW w AS (PARTITION BY vendor_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
)

VENDOR_MONTH_ROLLUP = (
    CLEAN
    + """
SELECT CASE grouping(vendor_id, month) WHEN 0 THEN 'vendor_month' WHEN 1 THEN 'vendor' ELSE 'all' END AS level,
       vendor_id, month, count(*) AS trips, sum(total_amount) AS gains, sum(trip_distance) AS distance,
       sum(total_amount) / NULLIF(sum(trip_distance), 0) AS gain_per_mile
FROM clean WHERE trip_distance > 0 GROUP BY ROLLUP (vendor_id, month)"""
)

EARNINGS_PIVOT_BY_MONTH = (
    EARNINGS
    + "\nSELECT vendor_id, "
    + ", ".join(
        f"max(gain_per_mile) FILTER (WHERE month = {m}) AS m{m:02d}" for m in range(1, 13)
    )
    + " FROM earnings GROUP BY vendor_id"
)

TRIP_DURATION_STATS = (
    CLEAN
    + """,
timed AS (SELECT *, epoch_us(dropoff_ts) / 60e6 - epoch_us(pickup_ts) / 60e6 AS dur
          FROM clean WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL)
SELECT vendor_id, month, count(*) AS timed_trips, avg(dur) AS avg_duration_min, max(dur) AS max_duration_min,
       count(*) FILTER (WHERE dur = 0) AS zero_duration,
       sum(trip_distance) FILTER (WHERE trip_distance > 0 AND dur > 0)
         / NULLIF(sum(dur) FILTER (WHERE trip_distance > 0 AND dur > 0) / 60, 0) AS avg_speed_mph
FROM timed GROUP BY vendor_id, month"""
)

ROUTE_POPULARITY_TOP = (
    CLEAN
    + """,
pairs AS (
  SELECT month, pu_location_id, do_location_id, count(*) AS trips, sum(total_amount) AS gains FROM clean
  WHERE NOT coalesce(pickup_ts = dropoff_ts AND trip_distance = 0 AND pu_location_id = do_location_id, false)
  GROUP BY ALL
)
SELECT * FROM (
  SELECT month, CAST(row_number() OVER (PARTITION BY month
                     ORDER BY trips DESC, pu_location_id, do_location_id) AS INTEGER) AS rank,
         pu_location_id, do_location_id, trips, gains FROM pairs)
WHERE rank <= 10"""
)

VENDOR_ACTIVITY_MONTHS = (
    "WITH"
    + LABELLED
    + """
SELECT vendor_id, list_sort(list_distinct(list(month))) AS months, min(month) AS first_month,
       max(month) AS last_month,
       CAST(max(month) - min(month) + 1 - count(DISTINCT month) AS INTEGER) AS gaps, count(*) AS trips
FROM labelled GROUP BY vendor_id"""
)

APPROX_DISTINCT_ROUTES_EXACT = (
    "WITH"
    + LABELLED
    + """
SELECT vendor_id, count(*) AS trips,
       CAST(count(DISTINCT (pu_location_id, do_location_id)) AS DOUBLE) AS distinct_routes
FROM labelled GROUP BY vendor_id"""
)

# Components by reachability over links in both directions; a zone seen only on
# trips that start and end in it is its own component.
ZONE_COMPONENTS = (
    CLEAN
    + """,
nodes AS (SELECT pu_location_id AS node FROM clean UNION SELECT do_location_id FROM clean),
links AS (
  SELECT DISTINCT pu_location_id AS a, do_location_id AS b FROM clean WHERE pu_location_id <> do_location_id
  UNION SELECT DISTINCT do_location_id, pu_location_id FROM clean WHERE pu_location_id <> do_location_id
),
reach AS (
  SELECT * FROM (WITH RECURSIVE r(start, node) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT r.start, l.b FROM r JOIN links l ON l.a = r.node
  ) SELECT * FROM r)
),
comp AS (SELECT start AS location_id, min(node) AS component_id FROM reach GROUP BY start)
SELECT location_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp"""
)

SCAN_TRIPS_PARQUET = "WITH" + LABELLED + "\nSELECT * EXCLUDE (file_year) FROM labelled"

_RAW_COLUMNS = (
    "vendor_id, pickup_ts, dropoff_ts, trip_distance, pu_location_id, do_location_id, "
    "payment_type, total_amount, source_file, month"
)

RECODE_PAYMENT_TYPE = (
    "WITH" + LABELLED + f"""
SELECT * REPLACE (CASE WHEN payment_type = 0 THEN 2 ELSE payment_type END AS payment_type)
FROM (SELECT {_RAW_COLUMNS} FROM labelled)"""
)

ZERO_NO_CHARGE_AMOUNT = (
    "WITH" + LABELLED + f"""
SELECT * REPLACE (CASE WHEN payment_type = 3 THEN 0.0 ELSE total_amount END AS total_amount)
FROM (SELECT {_RAW_COLUMNS} FROM labelled)"""
)

ABS_NEGATIVE_AMOUNT = (
    "WITH" + LABELLED + f"""
SELECT * REPLACE (CASE WHEN total_amount < 0 THEN -total_amount ELSE total_amount END AS total_amount)
FROM (SELECT {_RAW_COLUMNS} FROM labelled)"""
)

SWAP_REVERSED_TIMES = (
    "WITH" + LABELLED + f"""
SELECT * REPLACE (CASE WHEN pickup_ts > dropoff_ts THEN dropoff_ts ELSE pickup_ts END AS pickup_ts,
                  CASE WHEN pickup_ts > dropoff_ts THEN pickup_ts ELSE dropoff_ts END AS dropoff_ts)
FROM (SELECT {_RAW_COLUMNS} FROM labelled)"""
)

NORMALIZE_ZERO_DURATION = (
    "WITH" + LABELLED + f"""
SELECT * REPLACE (CASE WHEN pickup_ts = dropoff_ts THEN 0.0 ELSE trip_distance END AS trip_distance,
                  CASE WHEN pickup_ts = dropoff_ts THEN pu_location_id ELSE do_location_id END
                    AS do_location_id)
FROM (SELECT {_RAW_COLUMNS} FROM labelled)"""
)

AMOUNT_CONSISTENCY_BY_FILE = (
    "WITH"
    + LABELLED
    + """,
diffs AS (
  SELECT *, total_amount - (coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0)
         + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0)
         + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0)) AS d
  FROM labelled
)
SELECT source_file, month, count(*) AS rows, count(*) FILTER (WHERE total_amount IS NULL) AS null_total,
       count(*) FILTER (WHERE abs(d) > 0.01) AS mismatched,
       sum(d) FILTER (WHERE abs(d) > 0.01) AS net_difference
FROM diffs GROUP BY source_file, month"""
)

AIRPORT_TRIPS_MONTHLY = (
    CLEAN
    + """,
air AS (SELECT location_id, bool_or(coalesce(service_zone = 'Airport', false)) AS a FROM taxi_zones GROUP BY location_id),
tagged AS (
  SELECT c.*, coalesce(p.a, false) AS pa, coalesce(q.a, false) AS qa FROM clean c
  LEFT JOIN air p ON p.location_id = c.pu_location_id
  LEFT JOIN air q ON q.location_id = c.do_location_id
)
SELECT month, CASE WHEN pa AND qa THEN 'both' WHEN pa THEN 'from_airport' ELSE 'to_airport' END AS direction,
       count(*) AS trips, sum(total_amount) AS gains, sum(trip_distance) AS distance,
       sum(total_amount) / NULLIF(sum(trip_distance), 0) AS gain_per_mile
FROM tagged WHERE pa OR qa GROUP BY ALL"""
)

NEXT_FARE_WAIT = (
    CLEAN
    + """,
rides AS (SELECT * FROM clean WHERE pickup_ts < dropoff_ts),
pickups AS (SELECT DISTINCT pu_location_id AS zone, pickup_ts AS next_ts FROM rides),
waits AS (
  SELECT do_location_id AS location_id, CAST(hour(dropoff_ts) AS INTEGER) AS hour,
         date_diff('second', dropoff_ts, next_ts) / 60.0 AS wait
  FROM rides ASOF LEFT JOIN pickups ON do_location_id = zone AND dropoff_ts <= next_ts
)
SELECT location_id, hour, count(*) AS dropoffs, count(*) FILTER (wait <= 60) AS fares,
       avg(wait) FILTER (wait <= 60) AS avg_wait_min
FROM waits GROUP BY location_id, hour"""
)
