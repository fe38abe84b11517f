-- The city mart over the bronze tables without the rows that were loaded on 2024-11-15.
WITH cities AS (FROM dim_city WHERE load_timestamp::DATE IS DISTINCT FROM DATE '2024-11-15'),
summaries AS (FROM fact_passenger_summary WHERE load_timestamp::DATE IS DISTINCT FROM DATE '2024-11-15'),
buckets AS (FROM dim_repeat_trip_distribution WHERE load_timestamp::DATE IS DISTINCT FROM DATE '2024-11-15'),
trip_goals AS (FROM monthly_target_trips WHERE load_timestamp::DATE IS DISTINCT FROM DATE '2024-11-15'),
passenger_goals AS (FROM monthly_target_new_passengers WHERE load_timestamp::DATE IS DISTINCT FROM DATE '2024-11-15')
SELECT * FROM (
    WITH dim_city AS (FROM cities),
         fact_passenger_summary AS (FROM summaries),
         dim_repeat_trip_distribution AS (FROM buckets),
         monthly_target_trips AS (FROM trip_goals),
         monthly_target_new_passengers AS (FROM passenger_goals)
    SELECT * FROM ${city_view}
)
