WITH {{_validated_comments}}
SELECT reason, count(*)::BIGINT AS n_rows, count(DISTINCT id)::BIGINT AS n_ids
FROM comment_reasons GROUP BY reason
