WITH active AS (
    SELECT facility_id, year(action_date)::INT AS year,
           (min(year(action_date)) OVER (PARTITION BY facility_id))::INT AS cohort_year
    FROM {{pooled_records}} WHERE facility_id IS NOT NULL AND action_date IS NOT NULL
),
sizes AS (SELECT cohort_year, count(DISTINCT facility_id) AS cohort_size FROM active GROUP BY ALL)
SELECT cohort_year, year - cohort_year AS years_later, count(DISTINCT facility_id) AS facilities,
       cohort_size, count(DISTINCT facility_id) / cohort_size AS share
FROM active JOIN sizes USING (cohort_year) GROUP BY cohort_year, year, cohort_size
