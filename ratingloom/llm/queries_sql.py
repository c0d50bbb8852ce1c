"""DuckDB SQL equivalents of the queries in `queries` that have deterministic results."""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

DEDUPLICATED_LINES = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, regexp_replace({_LOWER.format("line")}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS line_key
    FROM lines),
counted AS (
    SELECT line_key, line_key <> '' AND count(DISTINCT doc_id) >= 10 AS common
    FROM keyed GROUP BY line_key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (common) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT common), ''))
           AS kept_sha256
FROM keyed JOIN counted USING (line_key)
GROUP BY doc_id
"""

_COMPONENTS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWER.format("text")}, '[^ \t-\r]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 1, 2)),
                                   lambda i: array_to_string(words[i:i + 2], ' '))) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= {{percent}} * (x.n + y.n - shared.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

JACCARD_COMPONENTS = _COMPONENTS.format(percent=90)

MINHASH_COMPONENTS = f"""
SELECT *, doc_id = component_id AS kept FROM ({_COMPONENTS.format(percent=85)})
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum(list_transform(list_zip(q.v, c.v), lambda p: p[1] * p[2])), 0)::BIGINT
               AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER best)::INTEGER AS rank, vec_id, score
FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY row_number() OVER best <= 5
"""

HARD_NEGATIVES = """
WITH vectors AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND label IS NOT NULL),
scored AS (
    SELECT a.vec_id AS anchor_id, c.vec_id, a.label = c.label AS agrees,
           coalesce(list_sum(list_transform(list_zip(a.v, c.v), lambda p: p[1] * p[2])), 0)::BIGINT
               AS score
    FROM vectors a JOIN vectors c ON a.vec_id <> c.vec_id WHERE a.vec_id % 50 = 0),
positives AS (
    SELECT * FROM scored WHERE agrees
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT anchor_id, p.vec_id AS positive_id, (row_number() OVER best)::INTEGER AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.agrees AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
WINDOW best AS (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)
QUALIFY row_number() OVER best <= 3
"""

# Digests computed directly from the rows. Covers all of `chat_digests` except the formatted length.
CHAT_DIGESTS = """
WITH turns AS (SELECT conv_id, turn, role, coalesce(text, '') AS text FROM conversations),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(concat(role, chr(10), text, chr(10)), '' ORDER BY turn, role, text) AS whole,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS trained
    FROM turns GROUP BY conv_id)
SELECT conv_id, n_turns, sha256(whole) AS turns_sha256, length(trained) AS loss_chars,
       sha256(trained) AS loss_sha256
FROM joined
"""
