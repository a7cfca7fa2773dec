-- Distance per tag and UTC day over successive known, non-(0,0) positions in the same day and facility.
WITH k AS (SELECT *, CAST(obsv_time AS DATE) AS day FROM location_hist
           WHERE to_x IS NOT NULL AND to_y IS NOT NULL AND obsv_time IS NOT NULL AND NOT (to_x = 0 AND to_y = 0)),
o AS (SELECT *, lag(to_x) OVER w AS px, lag(to_y) OVER w AS py, lag(day) OVER w AS pd, lag(to_fac) OVER w AS pf,
             lag(obsv_time) OVER w AS pt
      FROM k WINDOW w AS (PARTITION BY epc_nbr ORDER BY obsv_time))
SELECT epc_nbr, day,
       sum(CASE WHEN pt IS NOT NULL AND pd = day AND pf IS NOT DISTINCT FROM to_fac
                THEN sqrt((to_x - px) ^ 2 + (to_y - py) ^ 2) ELSE 0 END) AS distance,
       count(*)::BIGINT AS reports
FROM o GROUP BY 1, 2
