WITH calendar AS (
    SELECT unnest(generate_series(date_trunc('month', min(fetched_at)), max(fetched_at),
                                  INTERVAL 1 MONTH))::DATE AS month
    FROM water_feed
),
states AS (
    SELECT county_key, month, issued, closed AS closed_on,
           issued <= last_day(month) AND (closed IS NULL OR closed > last_day(month)) AS is_open
    FROM {{current_water_cases}}, calendar WHERE issued <= coalesce(closed, issued)
)
SELECT county_key AS county, month, count(*) FILTER (date_trunc('month', issued) = month) AS opened,
       count(*) FILTER (date_trunc('month', closed_on) = month) AS closed,
       count(*) FILTER (is_open) AS backlog,
       count(*) FILTER (is_open AND last_day(month) - issued > 365) AS over_a_year
FROM states GROUP BY county_key, month
