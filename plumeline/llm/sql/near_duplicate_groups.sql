-- Each document's component among those that share 80% of their word pairs, by comparing all.
WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+'
  ) AS words
  FROM documents
),
shingles AS (
  SELECT DISTINCT doc_id, shingle
  FROM (
    SELECT doc_id, unnest(words[:-2]) || ' ' || unnest(words[2:]) AS shingle
    FROM worded WHERE len(words) > 1
    UNION ALL
    SELECT doc_id, words[1] FROM worded WHERE len(words) = 1
  )
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
overlap AS (
  SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
  FROM shingles AS one JOIN shingles AS other USING (shingle)
  GROUP BY a, b
),
links AS (
  SELECT a, b
  FROM overlap JOIN sizes AS one ON one.doc_id = a JOIN sizes AS other ON other.doc_id = b
  WHERE 100 * shared >= 80 * (one.size + other.size - shared)
),
reach(doc_id, reached) AS (
  SELECT doc_id, doc_id FROM worded
  UNION
  SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id,
  doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, size
