-- Every record of every readable JSON document.
SELECT * EXCLUDE (elements), unnest(elements) AS element,
       (generate_subscripts(elements, 1) - 1)::INT AS position
FROM {{json_documents}}
