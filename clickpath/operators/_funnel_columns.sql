count(*)::BIGINT AS shipping_users_count,
       round(avg(trunc((pay - ship) / 60e6)), 2) AS shipping_and_payment_difference,
       count(pay)::BIGINT AS payment_users_count,
       round(avg(trunc((buy - pay) / 60e6)), 2) AS payment_and_purchase_difference,
       count(buy)::BIGINT AS purchase_users_count
