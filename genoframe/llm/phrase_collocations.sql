-- Each lang's firmest phrases, from a plain count of every run of one to four words, for DuckDB.
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
),
counts AS (
    SELECT lang, gram, count(*) AS f
    FROM (SELECT lang,
                 unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS gram
          FROM pieces, range(1, 5) sizes(size))
    GROUP BY ALL
),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(gram) = 1 GROUP BY lang),
candidates AS (SELECT lang, gram, f AS a FROM counts WHERE len(gram) > 1 AND f >= 30),
absorbed AS (
    SELECT inside.lang, inside.gram
    FROM (SELECT lang, a, gram[first:last] AS gram
          FROM candidates, range(1, 4) firsts(first), range(2, 5) lasts(last)
          WHERE last <= len(candidates.gram) AND last - first + 1 < len(candidates.gram)) longer
    JOIN candidates inside USING (lang, gram)
    WHERE 100 * longer.a >= 80 * inside.a
),
scored AS (
    SELECT c.lang, array_to_string(c.gram, ' ') AS phrase, a, head.f AS l, rest.f AS r,
           (2000000::HUGEINT * a // (head.f + rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(gram))) AS k
          FROM candidates ANTI JOIN absorbed USING (lang, gram)) c
    JOIN counts head ON head.lang = c.lang AND head.gram = c.gram[1:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.gram = c.gram[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.gram ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
