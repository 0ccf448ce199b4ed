WITH counted AS (SELECT * FROM {{distinct_air_actions}} WHERE county IS NOT NULL),
counties AS (SELECT county, count(*) AS in_county FROM counted GROUP BY ALL),
codes AS (SELECT code, count(*) AS with_code FROM counted GROUP BY ALL),
pairs AS (SELECT county, code, count(*) AS together FROM counted GROUP BY ALL)
SELECT county, code, coalesce(together, 0) AS actions, actions / in_county AS share,
       in_county * with_code / total AS expected, actions / expected AS concentration
FROM counties CROSS JOIN codes CROSS JOIN (SELECT count(*) AS total FROM counted)
LEFT JOIN pairs USING (county, code)
