WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (SELECT *, concat_ws(' ', word, lead(word) OVER (PARTITION BY doc_id ORDER BY place))
        AS shingle FROM placed)
    WHERE place < n_words OR n_words = 1),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT pairs.one, pairs.other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL) pairs
    JOIN sizes a ON a.doc_id = pairs.one JOIN sizes b ON b.doc_id = pairs.other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
