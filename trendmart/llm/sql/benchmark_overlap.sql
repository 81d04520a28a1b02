WITH texts AS (
  SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark
), worded AS (
  SELECT doc_id, item_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts
), items AS (
  SELECT item_id, words, least(len(words), 13) AS span FROM worded WHERE doc_id IS NULL AND len(words) > 0
), item_windows AS (
  SELECT item_id, unnest([array_to_string(words[i:i + span - 1], ' ') FOR i IN range(1, len(words) - span + 2)]) AS phrase
  FROM items
), document_windows AS (
  SELECT doc_id, span, unnest(range(1, len(words) - span + 2)) AS first_word,
         unnest([array_to_string(words[i:i + span - 1], ' ') FOR i IN range(1, len(words) - span + 2)]) AS phrase
  FROM worded, (SELECT DISTINCT span FROM items) WHERE doc_id IS NOT NULL
), hits AS (
  SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
         string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS item_list
  FROM (SELECT doc_id, item_id, unnest(range(first_word, first_word + span)) AS word
        FROM document_windows JOIN item_windows USING (phrase))
  GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_list, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
