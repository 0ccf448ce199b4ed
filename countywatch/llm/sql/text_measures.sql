-- The measures of the text as it came. The line rules are not stated here.
WITH parsed AS (
    SELECT row_number() OVER () AS serial, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT serial, place, word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along AS spelled
    FROM (SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parsed)
    WINDOW along AS (PARTITION BY serial ORDER BY place)
), repeats AS (
    SELECT serial, place FROM windows WHERE spelled IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY serial, spelled) > 1
), covered AS (
    SELECT serial, count(DISTINCT place + step) AS n_covered
    FROM repeats, range(3) AS steps(step)
    GROUP BY serial
), lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10))
               IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM parsed
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (serial)
