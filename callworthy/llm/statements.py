"""Independent DuckDB reference implementations of the built-in queries, limited to what SQL can express."""

_ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

UNIGRAM_SCORES = rf"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out,
           unnest(list_append(regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+'), ' end ')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""

STORED_SIZES = """
SELECT doc_id, strlen(coalesce(text, '')) + 8 AS size, crc32(coalesce(text, '')) AS text_crc32 FROM documents
"""

LICENSE_PHRASES = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
ahead AS (
    SELECT doc_id, place,
           string_agg(word || ' ', '') OVER (onward ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS next_words
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY place)),
phrases(phrase, label) AS (
    VALUES ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'), ('cc by nc ', 'cc-by-nc')),
places AS (SELECT doc_id, place, label FROM ahead JOIN phrases ON starts_with(next_words, phrase))
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
"""

TEXT_COUNTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY place)),
recurring AS (
    SELECT doc_id, place FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM recurring, range(3) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward, lead(word, 3) OVER onward) AS shingle
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 3, 1)),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
common AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS n
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT common.doc_id, other_id
    FROM common JOIN sizes AS one ON one.doc_id = common.doc_id JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * n >= 80 * (one.size + other.size - n)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reach.doc_id, other_id FROM reach JOIN links ON links.doc_id = reached)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, size
"""
