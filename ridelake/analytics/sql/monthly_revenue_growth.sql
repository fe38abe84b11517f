WITH monthly AS MATERIALIZED ${city_month_trips}
SELECT m.city_id, m.month, m.revenue, previous.revenue AS previous_revenue, year_ago.revenue AS year_ago_revenue,
       (m.revenue - previous.revenue) / nullif(previous.revenue, 0) AS mom_growth,
       (m.revenue - year_ago.revenue) / nullif(year_ago.revenue, 0) AS yoy_growth,
       (sum(m.revenue) OVER (PARTITION BY m.city_id, m.month[:4] ORDER BY m.month))::BIGINT AS ytd_revenue,
       m.revenue / nullif(sum(m.revenue) OVER (PARTITION BY m.month), 0) AS network_share
FROM monthly m
LEFT JOIN monthly previous ON previous.city_id = m.city_id AND previous.month_index = m.month_index - 1
LEFT JOIN monthly year_ago ON year_ago.city_id = m.city_id AND year_ago.month_index = m.month_index - 12
