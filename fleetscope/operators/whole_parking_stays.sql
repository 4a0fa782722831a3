-- Published parking slices chained into whole stays.
WITH r AS (
    SELECT payload::JSON AS j FROM parking_messages WHERE payload IS NOT NULL AND json_valid(payload)
),
p AS (
    SELECT j->>'$.f0' AS vehicle_id, j->>'$.f1.provider' AS provider,
           CASE WHEN json_type(j, '$.f1.start') IN ('BIGINT', 'UBIGINT') THEN (j->>'$.f1.start')::BIGINT END AS s,
           CASE WHEN json_type(j, '$.f1.end') IN ('BIGINT', 'UBIGINT') THEN (j->>'$.f1.end')::BIGINT END AS e
    FROM r WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.f1') = 'OBJECT'
),
slices AS (
    SELECT vehicle_id, s, max(e) AS e, min(provider) AS provider, (s // 600000 + 1) * 600000 AS boundary
    FROM p WHERE vehicle_id IS NOT NULL AND s IS NOT NULL GROUP BY vehicle_id, s
),
linked AS (
    SELECT *, coalesce(s = lag(boundary) OVER w
                       AND (lag(e) OVER w IS NULL OR lag(e) OVER w = lag(boundary) OVER w), false) AS goes_on
    FROM slices WINDOW w AS (PARTITION BY vehicle_id ORDER BY s)
),
numbered AS (
    SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END)
                  OVER (PARTITION BY vehicle_id ORDER BY s ROWS UNBOUNDED PRECEDING) AS stay
    FROM linked
),
stays AS (
    SELECT vehicle_id, min(s) AS s, arg_max_null(e, s) AS e, min(provider) AS provider, count(*) AS slices
    FROM numbered GROUP BY vehicle_id, stay
)
SELECT vehicle_id, make_timestamp(s * 1000) AS start_time, make_timestamp(e * 1000) AS end_time, provider, slices,
       e - s AS parked_ms
FROM stays
