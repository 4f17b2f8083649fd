-- Held-out error of a 10-step gradient-descent linear model of order value,
-- trained and scored from lineitem alone (one unrolled step per recursion).
WITH RECURSIVE feat AS (
  SELECT l_orderkey AS row_id,
         (count(*) - 4) / 2.0 AS x_lines,
         (sum(l_quantity) - 100) / 60.0 AS x_qty,
         (CAST(sum(CAST(round(l_discount * 100) AS BIGINT)) AS DOUBLE) / count(l_discount) / 100 - 0.05) / 0.02 AS x_disc,
         (CAST(sum(CAST(round(l_tax * 100) AS BIGINT)) AS DOUBLE) / count(l_tax) / 100 - 0.04) / 0.015 AS x_tax,
         CAST(sum(CAST(round(l_extendedprice * 100) AS BIGINT)) AS DOUBLE) / 100 / 100000 AS y
  FROM lineitem GROUP BY l_orderkey
), ok AS (SELECT * FROM feat WHERE x_qty IS NOT NULL AND x_disc IS NOT NULL AND x_tax IS NOT NULL AND y IS NOT NULL),
tr AS (SELECT * FROM ok WHERE row_id % 5 <> 0),
va AS (SELECT * FROM ok WHERE row_id % 5 = 0),
gd(step, w0, w1, w2, w3, w4) AS (
  SELECT 0, 1.0::DOUBLE, 1.0::DOUBLE, 1.0::DOUBLE, 1.0::DOUBLE, 1.0::DOUBLE
  UNION ALL
  SELECT step + 1,
         w0 - 0.1 * 2 * avg(r), w1 - 0.1 * 2 * avg(r * x_lines), w2 - 0.1 * 2 * avg(r * x_qty),
         w3 - 0.1 * 2 * avg(r * x_disc), w4 - 0.1 * 2 * avg(r * x_tax)
  FROM (SELECT g.*, t.x_lines, t.x_qty, t.x_disc, t.x_tax,
               g.w0 + g.w1 * t.x_lines + g.w2 * t.x_qty + g.w3 * t.x_disc + g.w4 * t.x_tax - t.y AS r
        FROM gd g, tr t WHERE g.step < 10) s
  GROUP BY step, w0, w1, w2, w3, w4
), w AS (SELECT * FROM gd WHERE step = 10),
scored AS (
  SELECT va.y, w.w0 + w.w1 * va.x_lines + w.w2 * va.x_qty + w.w3 * va.x_disc + w.w4 * va.x_tax - va.y AS e
  FROM va, w
)
SELECT (SELECT count(*) FROM tr)::BIGINT AS n_train,
       count(*)::BIGINT AS n_valid,
       avg(e * e) AS mse,
       sqrt(avg(e * e)) AS rmse,
       avg(abs(e)) AS mae,
       CASE WHEN count(*) FILTER (WHERE y = 0) > 0 THEN NULL ELSE 100 * avg(abs(e / y)) END AS mape,
       CASE WHEN var_pop(y) = 0 THEN NULL ELSE 1 - avg(e * e) / var_pop(y) END AS r2
FROM scored
