WITH checked AS (
  SELECT *,
         coalesce(regexp_matches(order_pay_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                  AND try_strptime(order_pay_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS time_ok,
         coalesce(is_order_pay_today IN (0, 1), false) AS flag_ok
  FROM order_lines
), reasons AS (
  SELECT order_id, imp_date, cid, goods_id, product_title, product_num, unit_price, order_pay_time, is_order_pay_today,
         list_filter([
           CASE WHEN NOT time_ok THEN 'pay_time_invalid' END,
           CASE WHEN product_title IS NULL THEN 'title_null' END,
           CASE WHEN product_num IS NULL OR product_num < 1 THEN 'units_invalid' END,
           CASE WHEN NOT flag_ok THEN 'flag_invalid' END,
           CASE WHEN time_ok AND flag_ok AND (
                  (is_order_pay_today = 1 AND CAST(strftime(try_strptime(order_pay_time, '%Y-%m-%d %H:%M:%S'), '%Y%m%d') AS BIGINT) <> imp_date)
               OR (is_order_pay_today = 0 AND CAST(strftime(try_strptime(order_pay_time, '%Y-%m-%d %H:%M:%S'), '%Y%m%d') AS BIGINT) = imp_date))
                THEN 'flag_mismatch' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM checked
)
SELECT * FROM reasons WHERE len(reasons) > 0
