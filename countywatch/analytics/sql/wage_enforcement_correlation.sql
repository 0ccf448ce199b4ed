WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY wage) AS by_wage,
           row_number() OVER (PARTITION BY year ORDER BY total) AS by_total
    FROM {{wage_observations}}
),
ranked AS (
    SELECT *, avg(by_wage) OVER (PARTITION BY year, wage) AS wage_rank,
           avg(by_total) OVER (PARTITION BY year, total) AS total_rank
    FROM numbered
)
SELECT year, count(*) AS counties,
       CASE WHEN min(wage) < max(wage) AND min(total) < max(total) THEN corr(wage, total) END AS pearson,
       CASE WHEN pearson IS NOT NULL THEN corr(wage_rank, total_rank) END AS spearman,
       CASE WHEN min(wage) < max(wage) THEN 1000 * regr_slope(total, wage) END AS slope
FROM ranked GROUP BY year
