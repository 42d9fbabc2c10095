"""DuckDB reference SQL for the queries expressible in SQL, used to check results on small tables."""

TOP_INNER_PRODUCTS = """
WITH usable AS MATERIALIZED (
    SELECT row_number() OVER () AS place, vec_id,
           [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.place, q.vec_id AS query_id, c.vec_id,
           list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM usable q JOIN usable c ON q.place <> c.place
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY place ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
"""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS place, vec_id, embedding::DOUBLE[] AS vector FROM embeddings
),
usable AS MATERIALIZED (
    FROM numbered
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
      AND len([x FOR x IN vector IF x <> 0]) > 0
),
links AS (
    SELECT a.place, b.place AS other
    FROM usable a JOIN usable b ON a.place <> b.place
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.9
),
reach(place, vec_id) AS (
    SELECT place, vec_id FROM numbered
    UNION
    SELECT links.other, reach.vec_id FROM reach JOIN links USING (place)
),
components AS (SELECT place, min(vec_id) AS component_id FROM reach GROUP BY place)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.place = numbered.place) AS n_links,
       component_id, coalesce(vec_id = component_id, false) AS kept
FROM numbered JOIN components USING (place)
"""
