"""DuckDB reference SQL for the corpus queries fully expressible in SQL, used as a test oracle."""

_A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER_TEXT = f"translate(coalesce(text, ''), '{_A_TO_Z}', '{_A_TO_Z.lower()}')"

NEAR_DUPLICATE_GROUPS = rf"""
    WITH RECURSIVE
    worded AS (
        SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    sets AS (
        SELECT doc_id, list_distinct([array_to_string(words[i:i + 1], ' ')
                                      FOR i IN range(1, greatest(len(words), 2))
                                      IF len(words) > 0]) AS shingles
        FROM worded),
    members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id, b.doc_id AS other
        FROM members a JOIN members b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION
        SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id)
    SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
    FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY ALL)
    USING (doc_id)"""

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
    WITH
    docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
    items AS (
        SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS size
        FROM benchmark),
    windows AS (
        SELECT item_id, size, unnest([array_to_string(words[i:i + size - 1], ' ')
                                      FOR i IN range(1, len(words) - size + 2)]) AS run
        FROM items WHERE size > 0),
    runs AS (
        SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS place,
               unnest([array_to_string(words[i:i + size - 1], ' ')
                       FOR i IN range(1, len(words) - size + 2)]) AS run
        FROM docs, (SELECT DISTINCT size FROM windows)),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit,
               list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
        FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
              FROM runs JOIN windows USING (run))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
           coalesce(len(ids), 0) AS n_items,
           sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
           hits.n_hit IS NOT NULL AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)"""

WARC_ROUND_TRIP = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha1(coalesce(html, '')) AS payload_digest,
               max(page_id) OVER (PARTITION BY html) AS largest,
               IF(payload_bytes >= 1000, nullif(largest, page_id), NULL) AS refers_to
        FROM pages)
    SELECT page_id, payload_bytes, payload_digest,
           IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM payloads"""
