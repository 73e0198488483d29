"""DuckDB SQL reference implementations of some of the reports in ``queries``.

The statements read views named ``documents`` and ``benchmark``, which must have unique ids.
"""

QUALITY_VERDICTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
           unnest([words[i:i + 4] FOR i IN range(1, len(words) - 3)]) AS phrase
    FROM split
), repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(5) t(step)
    GROUP BY doc_id
), measured AS (
    SELECT split.*, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated.n_repeat_words, 0) AS n_repeat_words
    FROM split LEFT JOIN repeated USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT (base_failed
            OR n_symbols > greatest(0.1 * n_words, 3)
            OR n_dup_lines > greatest(0.3 * len(lines), 2)
            OR word_chars NOT BETWEEN 2 * n_words AND 20 * n_words
            OR len([w FOR w IN words IF NOT regexp_matches(w, '\pL')]) > 0.6 * n_words
            OR len([w FOR w IN words IF regexp_matches(w, '^\p{Lu}{2}')]) > 0.6 * n_words
            OR contains(lower(body), 'lorem ipsum')) AS kept
FROM measured
"""

BENCHMARK_OVERLAP = r"""
WITH split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size,
           unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM split WHERE kind = 'item' AND len(words) > 0
), document_windows AS (
    SELECT id, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM split, (SELECT DISTINCT size FROM item_windows) WHERE kind = 'document'
), hits AS (
    SELECT id, count(DISTINCT position) AS n_hit, list(DISTINCT item_id::VARCHAR) AS items
    FROM (SELECT id, item_id, unnest(range(start, start + size)) AS position
          FROM document_windows JOIN item_windows USING (phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(list_sort(items), ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE kind = 'document'
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), members AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM (
        SELECT DISTINCT doc_id,
               unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM split WHERE len(words) > 0)
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM members one JOIN members other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, other_id FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id,
       doc_id = component_id AS kept
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM members) USING (doc_id)
GROUP BY doc_id
"""
