SELECT * FROM ${executive_view} LEFT JOIN ${bucket_shares} USING (city_id, month)
