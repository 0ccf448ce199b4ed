WITH known AS (
    SELECT strict_key, max(county_id) AS id, arg_max(county_name, county_id) AS name
    FROM {{keyed_counties}} GROUP BY strict_key
),
unknown_keys AS (
    SELECT county, county_key, count(*) AS records
    FROM {{pooled_records}} ANTI JOIN known ON county_key = strict_key
    WHERE county_key IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT county, id, name, string_split(county_key, '') AS letters_a,
           list_filter(string_split(strict_key, ''), lambda c: c <> '') AS letters_b,
           list_distinct(letters_a || letters_b) AS alphabet
    FROM unknown_keys, known
),
-- levenshtein counts bytes, so each pair is first respelled with one byte per code point.
measured AS (
    SELECT county, id, name, levenshtein(
        array_to_string(list_transform(letters_a, lambda c: chr(list_position(alphabet, c))), ''),
        array_to_string(list_transform(letters_b, lambda c: chr(list_position(alphabet, c))), '')
    )::INT AS distance
    FROM pairs
),
closest AS (
    SELECT county, max(id) AS county_id, arg_max(name, id) AS county_name, distance,
           count(*) - 1 AS alternatives
    FROM measured WHERE distance <= 2 GROUP BY county, distance
    QUALIFY distance = min(distance) OVER (PARTITION BY county)
)
SELECT county, records, county_id, county_name, distance, alternatives
FROM unknown_keys LEFT JOIN closest USING (county)
