"""Brute-force DuckDB SQL versions of the exact corpus queries, used as reference implementations in tests."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAREST_EMBEDDINGS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([1 FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
      AND len([1 FOR x IN embedding IF x <> 0]) > 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           max(list_dot_product(q.vector, c.vector)
               / (sqrt(list_dot_product(q.vector, q.vector)) * sqrt(list_dot_product(c.vector, c.vector)))) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id AND len(q.vector) = len(c.vector)
    WHERE q.vec_id % 50 = 0
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

JACCARD_COMPONENTS = rf"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no,
           concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY row_no ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT row_no, count(*) AS size FROM shingles GROUP BY row_no
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (row_no)
), links AS MATERIALIZED (
    SELECT a.row_no AS one, b.row_no AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reachable(row_no, reached_id) AS (
    SELECT row_no, doc_id FROM texts
    UNION
    SELECT other, reached_id FROM reachable JOIN links ON one = row_no
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached_id) AS component_id
FROM texts JOIN reachable USING (row_no) LEFT JOIN sizes USING (row_no)
GROUP BY row_no, doc_id, size
"""

BENCHMARK_CONTAMINATION = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), placed AS (
    SELECT row_no, is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), runs AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), item_windows AS (
    SELECT id AS item_id, run, len(run) AS width FROM runs WHERE is_item AND place <= greatest(n_words - 9, 1)
), hit_words AS (
    SELECT row_no, item_id::VARCHAR AS item_id, unnest(range(place, place + w.width)) AS hit
    FROM runs, (SELECT DISTINCT width FROM item_windows) widths, item_windows w
    WHERE NOT is_item AND w.width = widths.width AND w.run = runs.run[1:widths.width]
)
SELECT id AS doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM (SELECT row_no, id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hit_words USING (row_no)
GROUP BY row_no, id, n_words
"""
