WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), runs AS (
    SELECT lang, list_filter(regexp_split_to_array(piece, '[ \x09]+'), lambda w: w <> '') AS w FROM pieces
), phrases AS (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest(flatten(list_transform(range(1, 5), lambda size: list_transform(range(1, len(w) - size + 2), lambda i: w[i : i + size - 1])))) AS words FROM runs)
    GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM phrases WHERE len(words) = 1 GROUP BY lang
), frequent AS (
    SELECT * FROM phrases WHERE f >= 30
), inner_phrases AS (
    SELECT lang, words[i : j] AS words, max(f) AS longest
    FROM frequent, range(1, 5) starts(i), range(1, 5) ends(j)
    WHERE j > i AND j <= len(words) AND j - i + 1 < len(words)
    GROUP BY ALL
), cuts AS (
    SELECT p.lang, p.words, p.f AS a, k, l.f AS l, r.f AS r, 2000000::HUGEINT * p.f // (l.f + r.f) AS score
    FROM frequent p
    JOIN range(1, 4) cut(k) ON k < len(p.words)
    JOIN frequent l ON l.lang = p.lang AND l.words = p.words[1 : k]
    JOIN frequent r ON r.lang = p.lang AND r.words = p.words[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY p.lang, p.words ORDER BY score, k) = 1
)
SELECT c.lang, row_number() OVER (PARTITION BY c.lang ORDER BY score DESC, a DESC, array_to_string(c.words, ' ')) AS rank,
    array_to_string(c.words, ' ') AS phrase, a, l, r, n, score::BIGINT AS score
FROM cuts c JOIN totals USING (lang) LEFT JOIN inner_phrases i ON i.lang = c.lang AND i.words = c.words
WHERE coalesce(100 * longest < 80 * a, true)
QUALIFY rank <= 2000
