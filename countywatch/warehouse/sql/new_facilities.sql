-- The first fitting record of each facility key that is not stored.
SELECT *, CASE source WHEN 'air' THEN loose_key ELSE county END AS key,
       try_cast(regexp_extract(date_text, '^[0-9]{4}') AS INT) AS year
FROM {{cleaned_records}} ANTI JOIN {{stored_enforcements}} USING (source, ai_combined)
WHERE origin = 'tables' AND fits
QUALIFY row_number() OVER (PARTITION BY source, ai_combined ORDER BY record_id) = 1
