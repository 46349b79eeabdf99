WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS listed,
           coalesce(string_agg(text, '' ORDER BY turn, role, text) FILTER (role = 'assistant'), '') AS learnt
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(listed) AS turns_sha256, length(learnt) AS loss_chars, sha256(learnt) AS loss_sha256
FROM joined
