WITH spans AS (
    SELECT DISTINCT cust_acct_id AS a, cntrct_lead_id AS l, holding_id, elig_start AS s, coalesce(elig_end, DATE '9999-12-30') AS e
    FROM holdings WHERE cntrct_lead_id IS NOT NULL AND elig_start <= coalesce(elig_end, DATE '9999-12-30')
), firsts AS (  -- days on which a period begins: no other span reaches the day before
    SELECT DISTINCT a, l, s FROM spans x WHERE NOT EXISTS (
        SELECT 1 FROM spans y WHERE y.a IS NOT DISTINCT FROM x.a AND y.l = x.l AND y.s < x.s AND y.e >= x.s - 1)
), periods AS (
    SELECT f.a, f.l, f.s AS covered_from, max(x.e) AS e, count(DISTINCT x.holding_id) AS holding_count
    FROM (SELECT *, lead(s) OVER (PARTITION BY a, l ORDER BY s) AS following FROM firsts) f
    JOIN spans x ON x.a IS NOT DISTINCT FROM f.a AND x.l = f.l AND x.s >= f.s AND (f.following IS NULL OR x.s < f.following)
    GROUP BY 1, 2, 3
)
SELECT a AS cust_acct_id, l AS cntrct_lead_id, covered_from, CASE WHEN e < DATE '9999-12-30' THEN e END AS covered_to, holding_count,
       lead(covered_from) OVER (PARTITION BY a, l ORDER BY covered_from) - e - 1 AS gap_days
FROM periods
