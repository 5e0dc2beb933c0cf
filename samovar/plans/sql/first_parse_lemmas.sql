-- The lemma of each token's first parse.
SELECT token, arg_min(lemma, parse_rank) AS lemma FROM lemma_parses GROUP BY token
