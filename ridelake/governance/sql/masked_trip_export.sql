SELECT * REPLACE ('**MASKED**' AS trip_id, -1::BIGINT AS fare_amount, -1::BIGINT AS passenger_rating) FROM fact_trips
