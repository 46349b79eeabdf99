WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS word_no FROM texts
), runs AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS run
    FROM numbered
), starts AS (
    SELECT *, word_no + 35 <= n_words AND count(*) OVER (PARTITION BY run) > 1 AS repeats FROM runs
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY word_no ROWS 34 PRECEDING) AS removed FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY word_no) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
