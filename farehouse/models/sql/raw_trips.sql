-- The first record to arrive of each trip update.
SELECT * EXCLUDE (load_seq)
FROM trip_events
WHERE id IS NOT NULL AND updated_at IS NOT NULL
    AND load_seq IN (SELECT min(load_seq) FROM trip_events GROUP BY id, updated_at)
