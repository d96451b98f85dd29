"""The results of two queries, stated a second time in plain SQL for DuckDB. The tests hold the queries to them."""

# The part of `document_shards` that doesn't depend on the sample.
RECORD_SIZES_SQL = (
    "SELECT doc_id, coalesce(strlen(text), 0) + 16 AS size FROM documents"
)

_NEAREST_CENTROIDS_SQL = """
nearest_{0} AS (
    SELECT vec_id, label, part, v, entry,
           (list_inner_product(v, v) - 2 * list_inner_product(v, e) + list_inner_product(e, e))::BIGINT AS distance
    FROM parts JOIN entries_{0} USING (part)
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
),"""

_UPDATE_CENTROIDS_SQL = """
entries_{1} AS (
    SELECT part, entry, coalesce(list(mean ORDER BY place) FILTER (mean IS NOT NULL), e) AS e
    FROM entries_{0} LEFT JOIN (
        SELECT part, entry, place, floor(sum(x) / count(*)) AS mean
        FROM (SELECT part, entry, unnest(v) AS x, generate_subscripts(v, 1) AS place FROM nearest_{0}) GROUP BY ALL
    ) USING (part, entry)
    GROUP BY part, entry, e
),"""

EMBEDDING_CODES_SQL = f"""
WITH parts AS (
    SELECT vec_id, label, part, x[part * len(x) // 4 + 1 : (part + 1) * len(x) // 4] AS v
    FROM (SELECT *, list_transform(embedding, lambda c: floor(1024 * c::DOUBLE)) AS x FROM embeddings), range(4) t(part)
    WHERE len(list_filter(x, lambda c: isfinite(c))) = len(x)
),
entries_0 AS (
    SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry, v AS e
    FROM parts QUALIFY entry < 256
),
{"".join((_NEAREST_CENTROIDS_SQL + _UPDATE_CENTROIDS_SQL).format(number, number + 1) for number in range(4))}
{_NEAREST_CENTROIDS_SQL.format(4)}
digest AS (SELECT sha256(string_agg(array_to_string(e::BIGINT[], ','), ',' ORDER BY part, entry)) FROM entries_4)
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error,
       (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error, (FROM digest) AS codebooks_sha256
FROM nearest_4 GROUP BY vec_id, label
"""
