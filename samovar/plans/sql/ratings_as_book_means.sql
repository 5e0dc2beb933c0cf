-- Each clean rating replaced by its book's mean clean rating.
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
SELECT c.user_id, c.isbn, s.mean_rating::DOUBLE AS rating
FROM clean c JOIN (SELECT isbn, avg(rating) AS mean_rating FROM clean GROUP BY isbn) s USING (isbn)
