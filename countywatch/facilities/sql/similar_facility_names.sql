WITH entries AS (
    SELECT DISTINCT facility_id, zip,
           regexp_replace(lower(facility_name), '[^\pL\p{Nd}]', '', 'g') AS key
    FROM {{pooled_records}} WHERE key <> ''
),
pairs AS (
    SELECT a.facility_id AS id_a, b.facility_id AS id_b, zip,
           string_split(a.key, '') AS letters_a, string_split(b.key, '') AS letters_b,
           list_distinct(letters_a || letters_b) AS alphabet
    FROM entries AS a JOIN entries AS b USING (zip)
    WHERE a.facility_id < b.facility_id
      AND CASE WHEN abs(length(a.key) - length(b.key)) <= 2 THEN levenshtein(a.key, b.key) <= 8 END
),
-- levenshtein counts bytes, so each pair is first respelled with one byte per code point.
measured AS (
    SELECT id_a, id_b, zip, levenshtein(
        array_to_string(list_transform(letters_a, lambda c: chr(list_position(alphabet, c))), ''),
        array_to_string(list_transform(letters_b, lambda c: chr(list_position(alphabet, c))), '')
    )::INT AS edits
    FROM pairs
)
SELECT id_a, id_b, min(edits) AS distance, first(zip ORDER BY edits, zip) AS zip
FROM measured WHERE edits <= 2 GROUP BY id_a, id_b
