SELECT CASE
           WHEN kind IN ('new_beer', 'new_contract', 'hire')
               THEN if(json_type(if(json_valid(payload), payload, NULL)) = 'OBJECT', kind, 'bad_payload')
           WHEN kind IN ('receipt', 'line', 'payment', 'schedule', 'buy', 'sell', 'prepay', 'ship', 'move', 'place',
                         'cancel', 'rate', 'dismiss') THEN kind
           ELSE 'unknown_kind'
       END AS route,
       request_date, count(DISTINCT seq) AS request_count, count(DISTINCT call_id) AS call_count,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM request_log
GROUP BY ALL
