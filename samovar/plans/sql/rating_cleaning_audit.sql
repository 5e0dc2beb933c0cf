-- Every raw rating row by the first cleaning rule it fails, or kept / repeat.
WITH normalised AS (
    SELECT user_id,
           upper(replace(regexp_replace(isbn, '^[\s\pZ\x0b\x1c-\x1f\x85"]+|[\s\pZ\x0b\x1c-\x1f\x85"]+$', '', 'g'), '-', '')) AS isbn,
           rating
    FROM book_ratings
), marked AS (
    SELECT user_id, isbn,
           CASE WHEN NOT regexp_full_match(isbn, '[0-9]{9}[0-9X]') THEN 'bad_isbn'
                WHEN rating IS NULL THEN 'missing'
                WHEN rating = 0 THEN 'implicit'
                WHEN rating < 1 OR rating > 10 THEN 'out_of_range'
           END AS outcome
    FROM normalised
), pairs AS (
    SELECT user_id, isbn, count(*) AS n FROM marked WHERE outcome IS NULL GROUP BY user_id, isbn
), outcomes AS (
    SELECT outcome, count(*)::BIGINT AS n_rows FROM marked WHERE outcome IS NOT NULL GROUP BY outcome
    UNION ALL SELECT 'kept', count(*)::BIGINT FROM pairs
    UNION ALL SELECT 'repeat', (sum(n) - count(*))::BIGINT FROM pairs
)
SELECT outcome, n_rows FROM outcomes WHERE n_rows > 0
