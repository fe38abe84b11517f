-- However the rows arrive, the result is that of a full build.
SELECT * FROM ${city_view}
