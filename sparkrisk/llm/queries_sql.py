"""Brute-force DuckDB SQL reference implementations for some of the corpus queries."""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), products AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM products
QUALIFY rank <= 20
"""

SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), repeats AS (
    SELECT doc_id, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS is_repeat FROM windows
), judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS is_removed FROM repeats
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
