"""DuckDB reference queries that compute the expected output of some text jobs for their tests."""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS newest,
           payload_bytes >= 1000 AND page_id IS DISTINCT FROM newest AS revisits
    FROM pages)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, newest, NULL) AS refers_to
FROM payloads
"""

DECONTAMINATION = r"""
WITH texts AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND words <> []),
placed AS (
    SELECT id, is_item, len(words) AS total, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts),
ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY id, is_item ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed),
windows AS (
    SELECT id, is_item, place, width, array_to_string(run[:width], ' ') AS phrase
    FROM ahead JOIN widths ON len(run) >= width AND (NOT is_item OR width = least(total, 10))),
hits AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.place, doc.place + doc.width)) AS hit
    FROM windows doc JOIN windows item USING (phrase)
    WHERE item.is_item AND NOT doc.is_item)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT hit) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY doc_id, n_words
"""
