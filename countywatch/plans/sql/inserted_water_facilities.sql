SELECT ai_combined, max(county_id) AS county_id
FROM {{new_facilities}} LEFT JOIN {{keyed_counties}} USING (strict_key)
WHERE source = 'water' GROUP BY ai_combined
