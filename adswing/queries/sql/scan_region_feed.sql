-- The raw region feed rows of both periods.
SELECT f.*
FROM (SELECT *, 'android_region_daily' AS table_name FROM android_region_daily
      UNION ALL BY NAME
      SELECT *, 'ios_region_daily' AS table_name FROM ios_region_daily) f
JOIN periods ON p_date BETWEEN prev_start AND curr_end
