"""Brute-force DuckDB reference implementations of the corpus queries, covering the parts expressible in SQL."""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_TOKENS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_TOKENS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

# Covers only the leading columns of url_verdicts.
URL_RULES_SQL = """
WITH rules(host, path) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
), parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT p.*, (
    SELECT arg_max(r.host || r.path, length(r.host || r.path)) FROM rules r
    WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
) AS rule
FROM parts p
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, words[i:i + 2] AS shingle
    FROM (SELECT doc_id, {_WHITESPACE_TOKENS} AS words FROM documents), range(1, greatest(len(words) - 1, 2)) t(i)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (shingle)
        GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_ALPHANUMERIC_TOKENS} AS words FROM documents
), windows AS (
    SELECT item_id::VARCHAR AS item, words[i:i + 9] AS passage
    FROM (SELECT item_id, {_ALPHANUMERIC_TOKENS} AS words FROM benchmark), range(1, greatest(len(words) - 8, 2)) t(i)
    WHERE len(words) > 0
), passages AS (
    SELECT doc_id, i, words[i:i + size - 1] AS passage
    FROM texts, range(1, len(words) + 1) t(i), (SELECT DISTINCT len(passage) AS size FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item, unnest(range(i, i + len(passage))) AS place FROM passages JOIN windows USING (passage))
    GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

EMBEDDING_DUPLICATE_GROUPS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label)
    WHERE x.vec_id <> y.vec_id AND list_cosine_similarity(x.v, y.v) >= 0.93
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, b FROM reached JOIN links ON a = other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(other) AS component_id,
    vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""

# Covers only the leading columns of language_model_scores. DuckDB has no CRC-32, so it is computed bit by bit.
UNIGRAM_SCORES_SQL = f"""
WITH RECURSIVE checksums(doc_id, digits, n_bits, crc) AS (
    SELECT doc_id, doc_id::VARCHAR, 0, 4294967295 FROM documents
    UNION
    SELECT doc_id, digits, n_bits + 1,
        xor(crc >> 1, (xor(crc, ascii(digits[n_bits // 8 + 1]) >> (n_bits % 8)) & 1) * 3988292384)
    FROM checksums WHERE n_bits < 8 * length(digits)
), tokens AS (
    SELECT doc_id, xor(crc, 4294967295) % 7 = 2 AS held_out, unnest(list_append({_WHITESPACE_TOKENS}, ' ')) AS token
    FROM documents JOIN checksums USING (doc_id) WHERE n_bits = 8 * length(digits)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY ALL
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
GROUP BY doc_id, held_out, n
"""
