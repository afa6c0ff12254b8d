WITH docs AS (
    SELECT doc_id, ${normal_words} AS words FROM documents
), ngrams AS (
    SELECT item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, len(words) - width + 2)]) AS ngram
    FROM (SELECT item_id, ${normal_words} AS words FROM benchmark) WHERE len(words) > 0
), windows AS (
    SELECT doc_id, unnest(range(len(words))) AS start,
           unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words))]) AS ngram
    FROM docs, (SELECT DISTINCT width FROM ngrams)
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word_no
          FROM windows JOIN ngrams USING (ngram))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
