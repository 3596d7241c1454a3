SELECT order_pay_time,
       CASE WHEN regexp_matches(order_pay_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
            THEN strftime(try_strptime(order_pay_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') END AS pay_time
FROM (SELECT DISTINCT order_pay_time FROM order_lines) AS d
