WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(len(words))) AS word_no, unnest(words) AS word,
           unnest([array_to_string(words[i + 1:i + 50], ' ') FOR i IN range(len(words) - 49)]) AS passage
    FROM docs
), judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat
    FROM windows
), remaining AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY word_no) AS kept
    FROM (SELECT * FROM judged
          QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY word_no ROWS 49 PRECEDING))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM docs LEFT JOIN remaining USING (doc_id)
