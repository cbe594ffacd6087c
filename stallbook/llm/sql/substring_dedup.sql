WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), positions AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split
), windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM positions
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT doc_id, word, position,
           passage IS NOT NULL AND count(*) OVER (PARTITION BY passage) > 1 AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY position ROWS 34 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id,
       count(word) AS n_words,
       count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
