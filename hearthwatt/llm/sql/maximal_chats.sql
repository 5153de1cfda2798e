WITH turns AS (
  SELECT *, sha256(concat_ws(':', length(role), role, text)) AS digest
  FROM (SELECT DISTINCT conv_id, coalesce(turn, 0) AS turn, coalesce(role, 'unknown') AS role,
               coalesce(text, '') AS text
        FROM conversations WHERE conv_id IS NOT NULL)),
chats AS (
  SELECT conv_id, string_agg(digest, '' ORDER BY turn, digest) AS history FROM turns GROUP BY 1),
maximal AS (
  SELECT a.conv_id FROM chats a ANTI JOIN chats b
    ON starts_with(b.history, a.history) AND (b.history <> a.history OR b.conv_id < a.conv_id)),
shown AS (
  SELECT *, regexp_replace(role, '<(\|im_(start|end)\|>)', '< \1', 'g') AS speaker,
         regexp_replace(text, '<(\|im_(start|end)\|>)', '< \1', 'g') || '<|im_end|>' AS body
  FROM turns SEMI JOIN maximal USING (conv_id))
SELECT conv_id, floor(turn / 1024)::BIGINT AS part, count(*) AS n_turns,
       string_agg('<|im_start|>' || speaker || chr(10) || body || chr(10), ''
                  ORDER BY turn, digest) AS text,
       sum(if(role = 'assistant', length(body), 0))::BIGINT AS n_trained_chars
FROM shown GROUP BY 1, 2
