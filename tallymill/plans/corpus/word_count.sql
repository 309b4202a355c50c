-- DuckDB lower-cases letter by letter, so the dotted capital I and the final sigma are handled first.
WITH lowered AS (
    SELECT lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS text
    FROM documents
)
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(text, '[^\t-\r\x{85}\pZ]+')) AS word FROM lowered)
GROUP BY word
ORDER BY count DESC
