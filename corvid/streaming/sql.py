"""Expected-result SQL (DuckDB dialect, over the whole tables) for the final results of the streams."""

MOVIE_HOURLY_COUNTS_SQL = """
SELECT movie_id, date_trunc('hour', make_timestamp(timestamp * 1000000)) AS window_start,
       date_trunc('hour', make_timestamp(timestamp * 1000000)) + INTERVAL 1 HOUR AS window_end,
       count(*) AS count
FROM ratings WHERE timestamp IS NOT NULL GROUP BY ALL
"""

USER_SESSIONS_SQL = """
WITH e AS (SELECT user_id, movie_id, timestamp,
                  CASE WHEN timestamp - max(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp
                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) < 1800
                       THEN 0 ELSE 1 END AS new_session
           FROM ratings WHERE timestamp IS NOT NULL),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY timestamp
                                       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
      FROM e)
SELECT user_id, make_timestamp(min(timestamp) * 1000000) AS session_start,
       make_timestamp((max(timestamp) + 1800) * 1000000) AS session_end,
       count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies
FROM s GROUP BY user_id, session
"""

RATINGS_INGEST_SQL = """
SELECT user_id, movie_id, rating, timestamp, make_timestamp(timestamp * 1000000) AS event_time
FROM ratings WHERE rating BETWEEN 1 AND 5 AND timestamp IS NOT NULL
"""

WORD_COUNTS_SQL = """
SELECT lower(w) AS word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS w FROM book_lines) GROUP BY 1
"""

STATION_EXTREMES_SQL = """
SELECT station_id,
       min(temperature) FILTER (WHERE measure_type = 'TMIN')::DOUBLE / 10 AS min_c,
       max(temperature) FILTER (WHERE measure_type = 'TMAX')::DOUBLE / 10 AS max_c,
       max(date) AS last_date
FROM readings
WHERE measure_type IN ('TMIN', 'TMAX') AND temperature IS NOT NULL AND temperature <> -9999
GROUP BY station_id
"""

CUSTOMER_SPEND_SQL = """
SELECT customer_id, sum(price) AS total_spent, count(*) AS n_rows FROM purchases GROUP BY customer_id
"""

LATE_USER_SESSIONS_SQL = """
WITH p AS (SELECT user_id, arrival_no, started_at AS t FROM plays WHERE started_at IS NOT NULL),
near AS (SELECT a.user_id, a.arrival_no, a.t, max(b.t) FILTER (b.t <= a.t) AS before, min(b.t) FILTER (b.t > a.t) AS after
         FROM p a LEFT JOIN p b ON b.user_id = a.user_id AND b.arrival_no < a.arrival_no GROUP BY ALL),
marked AS (SELECT *, coalesce(t - before < INTERVAL 1800 SECOND AND after - t < INTERVAL 1800 SECOND
                              AND after - before >= INTERVAL 1800 SECOND, false) AS bridge,
           coalesce(t - lag(t) OVER w >= INTERVAL 1800 SECOND, true) AS begins
           FROM near WINDOW w AS (PARTITION BY user_id ORDER BY t, arrival_no)),
s AS (SELECT *, sum(begins::INTEGER) OVER (PARTITION BY user_id ORDER BY t, arrival_no ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id, min(t) AS session_start, max(t) + INTERVAL 1800 SECOND AS session_end, count(*) AS n_rows,
       count(*) FILTER (bridge) AS n_bridges
FROM s GROUP BY user_id, session HAVING count(*) FILTER (bridge) > 0
"""
