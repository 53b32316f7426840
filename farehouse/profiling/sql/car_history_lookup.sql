-- All versions of the car with the most different product lists.
SELECT row_number() OVER (ORDER BY updated_at NULLS LAST, load_seq) AS event_number, *
FROM car_versions
WHERE _id = (
    SELECT _id FROM car_versions WHERE _id NOTNULL
    GROUP BY _id ORDER BY count(DISTINCT product_ids) DESC, _id LIMIT 1
)
