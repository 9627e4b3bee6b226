"""Reference DuckDB queries for the corpus jobs that have exact results. Not designed to scale."""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE
worded AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingled AS (
    SELECT
        doc_id,
        list_distinct(
            [array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(greatest(len(words) - 4, least(len(words), 1)))]
        ) AS shingles
    FROM worded
),
cells AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner
    FROM cells AS one JOIN cells AS other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, partner FROM reachable JOIN links ON links.doc_id = reached
)
SELECT
    doc_id,
    len(shingles) AS n_shingles,
    (SELECT min(reached) FROM reachable WHERE reachable.doc_id = shingled.doc_id) AS component_id
FROM shingled
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT asking.vec_id AS query_id, found.vec_id, list_dot_product(asking.vector, found.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS found ON asking.vec_id % 20 = 0 AND asking.vec_id <> found.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""
