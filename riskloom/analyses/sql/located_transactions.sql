-- Every transaction with the first country, by code point, of its location.
FROM fact_transactions AS fact
SELECT *, (SELECT min(country) FROM dim_location WHERE location_key = fact.location_key) AS country
