-- Needs the enclosing query to start with WITH RECURSIVE.
-- Hash bucket of every distinct token in bucket_tokens(token): 32-bit MurmurHash3
-- (x86 variant, seed 42) of the token's UTF-8 bytes, modulo 2^18. Multiplications
-- run in HUGEINT and are reduced modulo 2^32.
-- Constants: c1 = 0xcc9e2d51 = 3432918353, c2 = 0x1b873593 = 461845907,
-- n = 0xe6546b64 = 3864292196, f1 = 0x85ebca6b = 2246822507, f2 = 0xc2b2ae35 = 3266489909.
token_bytes AS (
  SELECT DISTINCT token, hex(encode(token)) AS hx, octet_length(encode(token)) AS n FROM bucket_tokens
),
block_steps AS (
  SELECT token, hx, n, 0 AS i, 42::BIGINT AS h FROM token_bytes
  UNION ALL
  SELECT token, hx, n, i + 1 AS i, (r13 * 5 + 3864292196) % 4294967296 AS h
  FROM (
    SELECT token, hx, n, i, ((hk << 13) | (hk >> 19)) & 4294967295 AS r13
    FROM (
      SELECT token, hx, n, i, xor(h, (k1r::HUGEINT * 461845907 % 4294967296)::BIGINT) AS hk
      FROM (
        SELECT token, hx, n, i, h, ((k1 << 15) | (k1 >> 17)) & 4294967295 AS k1r
        FROM (
          SELECT token, hx, n, i, h,
            ((('0x' || substr(hx, 8 * i + 1, 2))::BIGINT
              | (('0x' || substr(hx, 8 * i + 3, 2))::BIGINT << 8)
              | (('0x' || substr(hx, 8 * i + 5, 2))::BIGINT << 16)
              | (('0x' || substr(hx, 8 * i + 7, 2))::BIGINT << 24))::HUGEINT * 3432918353 % 4294967296)::BIGINT AS k1
          FROM block_steps WHERE i < n // 4))))
),
block_hash AS (
  SELECT token, hx, n, h FROM block_steps WHERE i = n // 4
),
tail_value AS (
  SELECT token, n, h,
    (CASE WHEN n % 4 >= 1 THEN ('0x' || substr(hx, 8 * (n // 4) + 1, 2))::BIGINT ELSE 0 END)
    | (CASE WHEN n % 4 >= 2 THEN ('0x' || substr(hx, 8 * (n // 4) + 3, 2))::BIGINT << 8 ELSE 0 END)
    | (CASE WHEN n % 4 >= 3 THEN ('0x' || substr(hx, 8 * (n // 4) + 5, 2))::BIGINT << 16 ELSE 0 END) AS t
  FROM block_hash
),
tail_mixed AS (
  SELECT token, n, h, ((t::HUGEINT * 3432918353 % 4294967296)::BIGINT) AS t1 FROM tail_value
),
tail_hash AS (
  SELECT token, n,
    CASE WHEN n % 4 = 0 THEN h
         ELSE xor(h, ((((t1 << 15) | (t1 >> 17)) & 4294967295)::HUGEINT * 461845907 % 4294967296)::BIGINT) END AS h
  FROM tail_mixed
),
final_mix AS (
  SELECT token, xor(xor(h, n), xor(h, n) >> 16) AS f1 FROM tail_hash
),
final_mix2 AS (
  SELECT token, (f1::HUGEINT * 2246822507 % 4294967296)::BIGINT AS f2 FROM final_mix
),
final_mix3 AS (
  SELECT token, (xor(f2, f2 >> 13)::HUGEINT * 3266489909 % 4294967296)::BIGINT AS f4 FROM final_mix2
),
token_buckets AS (
  SELECT token, (xor(f4, f4 >> 16) & 262143)::INTEGER AS bucket FROM final_mix3
)
