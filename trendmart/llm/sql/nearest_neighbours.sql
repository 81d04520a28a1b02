WITH components AS (
  SELECT vec_id, generate_subscripts(embedding, 1) AS dim, floor(1024 * unnest(embedding)::DOUBLE) AS x
  FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
  SELECT query.vec_id AS query_id, other.vec_id, sum(query.x::BIGINT * other.x::BIGINT)::BIGINT AS score
  FROM components query JOIN components other USING (dim)
  WHERE query.vec_id % 100 = 0 AND other.vec_id <> query.vec_id
  GROUP BY query.vec_id, other.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
