-- Trips, revenue and tips per service, month and payment type.
SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month,
       payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
         WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END
         AS payment_type_description,
       count(*) AS trips, sum(total_amount) AS total_amount, sum(tip_amount) AS tip_amount
FROM fact_trips
GROUP BY 1, 2, 3
