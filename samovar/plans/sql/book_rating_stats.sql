-- Mean clean rating and number of raters per normalised isbn.
WITH clean AS (
    SELECT user_id, isbn, avg(rating) AS rating
    FROM (
        SELECT user_id,
               upper(replace(regexp_replace(isbn, '^[\s\pZ\x0b\x1c-\x1f\x85"]+|[\s\pZ\x0b\x1c-\x1f\x85"]+$', '', 'g'), '-', '')) AS isbn,
               rating
        FROM book_ratings
    )
    WHERE regexp_full_match(isbn, '[0-9]{9}[0-9X]') AND rating BETWEEN 1 AND 10
    GROUP BY user_id, isbn
)
SELECT isbn, avg(rating)::DOUBLE AS mean_rating, count(*)::BIGINT AS n_ratings FROM clean GROUP BY isbn
