SELECT *, (row_number() OVER (ORDER BY county NULLS LAST, year NULLS LAST, source, ai_combined))::INT
              AS position
FROM {{named_enforcements}} QUALIFY position <= 100
