-- Distinct trimmed, lower-cased, non-blank lines per word list.
SELECT DISTINCT list_name, word
FROM (
    SELECT list_name, lower(regexp_replace(line, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g')) AS word
    FROM word_lists
)
WHERE word <> ''
