"""Brute-force DuckDB SQL reference implementations used to test some of the corpus queries."""

_VALID_VECTORS_CTE = """directed AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
)"""

EXACT_NEIGHBOURS_SQL = f"""
WITH {_VALID_VECTORS_CTE},
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_cosine_similarity(q.vector, c.vector) AS score
    FROM directed q JOIN directed c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""

EMBEDDING_GROUPS_SQL = f"""
WITH RECURSIVE {_VALID_VECTORS_CTE},
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM directed a JOIN directed b ON a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95
),
reached AS (
    SELECT vec_id, vec_id AS target FROM embeddings
    UNION
    SELECT links.vec_id, target FROM links JOIN reached ON links.other = reached.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(target) AS component_id, vec_id = min(target) AS kept
FROM reached GROUP BY vec_id
"""

SECRET_COUNTS_SQL = """
WITH found AS (
    SELECT doc_id,
        regexp_extract_all(coalesce(text, ''),
            '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)',
            2) AS assigned,
        regexp_extract_all(coalesce(text, ''), 'AKIA[A-Z0-9]+') AS access_keys,
        regexp_extract_all(coalesce(text, ''), '[0-9a-f]+') AS hex_runs
    FROM documents
)
SELECT doc_id,
    len(list_filter(assigned, lambda x: length(x) >= 8)) AS n_assign,
    len(list_filter(access_keys, lambda x: length(x) >= 16)) AS n_access,
    len(list_filter(hex_runs, lambda x: length(x) >= 32)) AS n_hex
FROM found
"""
