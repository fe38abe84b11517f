WITH months AS (SELECT start_of_month, month_name FROM dim_date),
     rated_days AS (SELECT DISTINCT start_of_month AS date, start_of_month FROM dim_date)
SELECT * FROM ${passenger_kpis}
