-- The fact rows that close a trip.
-- uses: fact_trips
FROM fact_trips WHERE reason NOTNULL
