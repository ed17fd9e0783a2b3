"""DuckDB reference SQL for some of the corpus queries, written independently of the operators' algorithms."""

URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (VALUES
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
located AS (
    SELECT row_number() OVER () AS serial, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, l.host, l.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM located l LEFT JOIN rules r ON ends_with('.' || l.host, '.' || r.host) AND starts_with(l.path, r.path)
QUALIFY row_number() OVER (PARTITION BY serial ORDER BY length(r.host || r.path) DESC) = 1
"""

_FINITE_EMBEDDINGS_SQL = """
    SELECT vec_id, embedding::DOUBLE[] AS embedding FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0"""

_TOP_20_SQL = """
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""

EXACT_TOP_K_SQL = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x)) AS embedding FROM ({_FINITE_EMBEDDINGS_SQL})),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.embedding, v.embedding)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 20 = 0)
{_TOP_20_SQL}"""

EMBEDDING_NEIGHBOURS_SQL = f"""
WITH vectors AS (FROM ({_FINITE_EMBEDDINGS_SQL}) WHERE len(list_filter(embedding, lambda x: x != 0)) > 0),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.embedding, v.embedding) AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 20 = 0)
{_TOP_20_SQL}"""

_KMEANS_ASSIGN_SQL = """
members_{step} AS MATERIALIZED (
    SELECT vec_id, embedding, cluster,
        list_sum(list_transform(embedding, lambda x, i: (x - centroid[i]) * (x - centroid[i]))) AS distance
    FROM vectors, centroids_{step} QUALIFY row_number() OVER (PARTITION BY serial ORDER BY distance, cluster) = 1)"""

_KMEANS_UPDATE_SQL = """
centroids_{following} AS MATERIALIZED (
    SELECT cluster, coalesce(moved, centroid) AS centroid FROM centroids_{step} LEFT JOIN (
        SELECT cluster, list((total - (total % size + size) % size) // size ORDER BY place) AS moved FROM (
            SELECT cluster, place, sum(embedding[place]) AS total, count(*) AS size
            FROM members_{step}, generate_series(1, 64) AS places(place) GROUP BY ALL)
        GROUP BY cluster) USING (cluster))"""

_KMEANS_ROUNDS_SQL = "".join(
    f"{_KMEANS_ASSIGN_SQL},{_KMEANS_UPDATE_SQL},".format(step=step, following=step + 1)
    for step in range(3)
)

EMBEDDING_CLUSTERS_SQL = f"""
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, vec_id, [floor(64 * x)::HUGEINT FOR x IN embedding] AS embedding
    FROM ({_FINITE_EMBEDDINGS_SQL}) WHERE len(embedding) = 64),
centroids_0 AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY sha256('1:' || vec_id))::INT - 1 AS cluster, embedding AS centroid
    FROM vectors QUALIFY cluster < 16),{_KMEANS_ROUNDS_SQL}{_KMEANS_ASSIGN_SQL.format(step=3)}
SELECT vec_id, cluster, distance::BIGINT AS distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia, (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM members_3 JOIN centroids_3 USING (cluster)
"""

REPEATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split)),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
judged AS (SELECT *, coalesce(doc_id != keeper, false) AS is_dropped FROM keyed LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT is_dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
