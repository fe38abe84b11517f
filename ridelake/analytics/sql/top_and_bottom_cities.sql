WITH sides AS (SELECT *, unnest(['top', 'bottom']) AS side FROM ${current_new_passengers})
SELECT month, side, (row_number() OVER ranking)::INTEGER AS place, city_id, new_passengers,
       new_passengers / nullif(sum(new_passengers) OVER (PARTITION BY month, side), 0) AS network_share
FROM sides
WINDOW ranking AS (PARTITION BY month, side ORDER BY if(side = 'top', -1, 1) * new_passengers, city_id)
QUALIFY place <= 3
