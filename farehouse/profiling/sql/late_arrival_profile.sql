-- Per entity, its receipts and the lag from each record's update to its first receipt.
WITH records AS (
    SELECT
        entity,
        (epoch_us(min(received_at)) - epoch_us(updated_at)) / 1e6 AS lag,
        min(received_at) > min(min(received_at))
            OVER (PARTITION BY entity, record_id ORDER BY updated_at DESC) AS overtaken
    FROM arrival_log
    WHERE record_id NOTNULL AND updated_at NOTNULL AND received_at NOTNULL
    GROUP BY entity, record_id, updated_at
)
SELECT
    entity,
    count(unusable) AS num_receipts,
    count(*) FILTER (unusable) AS unusable_receipts,
    count(lag) AS num_records,
    quantile_cont(lag, 0.5) AS p50_seconds,
    quantile_cont(lag, 0.95) AS p95_seconds,
    quantile_cont(lag, 0.99) AS p99_seconds,
    max(lag) AS max_seconds,
    count(*) FILTER (lag > 60) AS over_minute,
    count(*) FILTER (lag > 3600) AS over_hour,
    count(*) FILTER (lag > 86400) AS over_day,
    count(*) FILTER (lag > 604800) AS over_week,
    count(*) FILTER (overtaken) AS out_of_order
FROM (
    SELECT entity, record_id ISNULL OR updated_at ISNULL OR received_at ISNULL AS unusable
    FROM arrival_log
    UNION ALL BY NAME
    FROM records
)
GROUP BY entity
