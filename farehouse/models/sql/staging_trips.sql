-- The updates that open, reassign or close a trip, if they have two stops.
-- uses: reduced_trips
SELECT * FROM reduced_trips WHERE json_array_length(try_cast(stops AS JSON)) = 2
