SELECT source, county_key AS county, count(*) AS records,
       quantile_disc(fetch_day - action_date, 0.5)::INT AS p50,
       quantile_disc(fetch_day - action_date, 0.9)::INT AS p90,
       quantile_disc(fetch_day - action_date, 0.99)::INT AS p99
FROM {{pooled_records}} WHERE action_date IS NOT NULL GROUP BY source, county_key
