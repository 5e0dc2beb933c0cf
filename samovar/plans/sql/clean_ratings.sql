-- Explicit ratings per (user_id, normalised isbn): mean rating and number of rows.
WITH normalised AS (
    SELECT user_id,
           upper(replace(regexp_replace(isbn, '^[\s\pZ\x0b\x1c-\x1f\x85"]+|[\s\pZ\x0b\x1c-\x1f\x85"]+$', '', 'g'), '-', '')) AS isbn,
           rating
    FROM book_ratings
)
SELECT user_id, isbn, avg(rating)::DOUBLE AS rating, count(*)::BIGINT AS n_rows
FROM normalised
WHERE regexp_full_match(isbn, '[0-9]{9}[0-9X]') AND rating BETWEEN 1 AND 10
GROUP BY user_id, isbn
