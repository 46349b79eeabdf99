WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM documents, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS _(piece)
), sizes AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), occurrences AS (
    SELECT lang, unnest(list_transform(range(1, len(words) - k + 2), lambda i: words[i:i + k - 1])) AS words
    FROM pieces, range(1, 5) AS _(k)
), frequent AS (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 30
), inside AS (
    SELECT lang, words[i:j] AS words, max(f) AS host
    FROM frequent, range(1, 4) AS firsts(i), range(2, 5) AS lasts(j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words)
    GROUP BY ALL
), cuts AS (
    SELECT lang, words, f AS a, k, words[:k] AS head, words[k + 1:] AS tail
    FROM frequent LEFT JOIN inside USING (lang, words), range(1, 4) AS _(k)
    WHERE k < len(words) AND coalesce(100 * host < 80 * f, true)
), scored AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, x.f AS l, y.f AS r,
           (2000000::HUGEINT * a // (x.f + y.f))::BIGINT AS score
    FROM cuts
    JOIN frequent x ON x.lang = cuts.lang AND x.words = head
    JOIN frequent y ON y.lang = cuts.lang AND y.words = tail
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM scored JOIN sizes USING (lang)
QUALIFY rank <= 2000
