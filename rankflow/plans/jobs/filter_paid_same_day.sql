SELECT *
FROM order_lines
WHERE is_order_pay_today = 1
  AND regexp_matches(order_pay_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
  AND CAST(strftime(try_strptime(order_pay_time, '%Y-%m-%d %H:%M:%S'), '%Y%m%d') AS BIGINT) = imp_date
