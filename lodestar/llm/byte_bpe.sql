-- Contracts each word's tokens to a fixpoint.  tokens(word, pos, id, byte) holds one row for each
-- byte, merges(a, b, made) the pairs of tokens that may join.  Each round joins every
-- occurrence of a word's lowest pair, from the left where they overlap, and every pair whose
-- tokens no neighbour can take away first: whatever the neighbour grows to, it keeps its byte at
-- the border, and joins_after and joins_before hold the lowest rank that a token can get with it.
WITH RECURSIVE step AS (
    SELECT word, pos, id, byte AS first, byte AS last, 0 AS round FROM tokens
    UNION ALL
    SELECT word, pos, CASE WHEN hit THEN made ELSE id END, first, CASE WHEN hit THEN next_last ELSE last END, round + 1
    FROM (
        WITH pair AS MATERIALIZED (
            SELECT near.*, made
            FROM (
                SELECT *,
                       row_number() OVER (ORDER BY pos) AS nth,
                       CASE WHEN lead(word) OVER (ORDER BY pos) = word THEN lead(id) OVER (ORDER BY pos) END AS next_id,
                       lead(last) OVER (ORDER BY pos) AS next_last,
                       CASE WHEN lead(word, 2) OVER (ORDER BY pos) = word THEN lead(first, 2) OVER (ORDER BY pos) END AS first_after,
                       CASE WHEN lag(word) OVER (ORDER BY pos) = word THEN lag(id) OVER (ORDER BY pos) END AS id_before,
                       CASE WHEN lag(word) OVER (ORDER BY pos) = word THEN lag(last) OVER (ORDER BY pos) END AS last_before
                FROM step
            ) AS near LEFT JOIN merges ON id = a AND next_id = b
        )
        SELECT *, lag(hit, 1, false) OVER (ORDER BY pos) AS taken
        FROM (
            SELECT open.*,
                   made IS NOT NULL AND CASE
                       WHEN id = next_id THEN made = least_made AND (nth - run) % 2 = 0
                       ELSE made = least_made OR (made < coalesce(after.lowest, made + 1) AND made < coalesce(before.lowest, made + 1))
                   END AS hit
            FROM (
                SELECT *, max(CASE WHEN id IS DISTINCT FROM id_before THEN nth END) OVER (ORDER BY pos) AS run
                FROM pair JOIN (SELECT word, min(made) AS least_made FROM pair GROUP BY word HAVING min(made) IS NOT NULL) USING (word)
            ) AS open
            LEFT JOIN joins_after AS after ON after.token = next_id AND after.byte = first_after
            LEFT JOIN joins_before AS before ON before.token = id AND before.byte = last_before
        )
    )
    WHERE NOT taken
)
SELECT word, id
FROM step JOIN (SELECT word, max(round) AS round FROM step GROUP BY word) USING (word, round)
ORDER BY word, pos
