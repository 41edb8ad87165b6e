WITH {{events}}
SELECT ['1 Monday', '2 Tuesday', '3 Wednesday', '4 Thursday', '5 Friday', '6 Saturday', '7 Sunday'][
           isodow(strptime(event_date, '%Y%m%d')::DATE)] AS week_day,
       make_timestamp(ts) AS event_timestamp, event_name, user_pseudo_id AS user_id,
       purchase_revenue_in_usd, channel
FROM ev
