WITH landings AS (
    SELECT load_date, count(*) AS attempts, count(*) FILTER (outcome = 'failed') AS failed,
           min(finished_at) FILTER (outcome = 'success') AS landed_at
    FROM landing_runs GROUP BY load_date
), loads AS (
    SELECT load_date, max(created_at) AS inserted_at, count(*) AS stored_rows
    FROM ods_rates GROUP BY load_date
)
SELECT load_date, coalesce(attempts, 0) AS attempts, coalesce(failed, 0) AS failed_attempts,
       landed_at, inserted_at, coalesce(stored_rows, 0) AS stored_rows,
       date_sub('minute', landed_at, inserted_at) AS minutes_waited,
       EXISTS (
           SELECT 1 FROM loads later
           WHERE later.load_date > loads.load_date AND later.inserted_at < loads.inserted_at
       ) AS out_of_order
FROM landings FULL JOIN loads USING (load_date)
