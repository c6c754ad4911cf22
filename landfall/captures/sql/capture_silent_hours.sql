-- Runs of hours without rows, from the full grid of partitions and hours.
WITH hours AS (
    SELECT hub, unnest(generate_series(min(slice_hour), max(slice_hour), INTERVAL 1 HOUR)) AS hour
    FROM capture_rows GROUP BY hub
), silent AS (
    SELECT hub, hub_partition, hour
    FROM hours JOIN (SELECT DISTINCT hub, hub_partition FROM capture_rows) USING (hub)
    EXCEPT
    SELECT hub, hub_partition, slice_hour FROM capture_rows
), runs AS (
    SELECT *,
           hour - to_hours(row_number() OVER (PARTITION BY hub, hub_partition ORDER BY hour)) AS run
    FROM silent
)
SELECT hub, hub_partition, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS silent_hours
FROM runs
GROUP BY hub, hub_partition, run
