-- Russian stop words: the 'stop' list plus two colloquial spellings.
SELECT DISTINCT word
FROM (
    SELECT lower(regexp_replace(line, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g')) AS word
    FROM word_lists WHERE list_name = 'stop'
    UNION ALL SELECT 'чё'
    UNION ALL SELECT 'че'
)
WHERE word <> ''
