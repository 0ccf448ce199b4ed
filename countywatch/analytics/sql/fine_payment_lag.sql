WITH fines AS (
    SELECT ai, action_date AS assessed,
           (SELECT min(action_date) FROM {{distinct_air_actions}} AS payment
            WHERE payment.code = 'FP' AND payment.ai = fine.ai
              AND payment.action_date >= fine.action_date) AS paid
    FROM {{distinct_air_actions}} AS fine WHERE code = 'FA'
)
SELECT *, (paid - assessed)::INT AS days_to_pay,
       nullif(count(paid) OVER (PARTITION BY ai, paid), 0) AS fines_settled
FROM fines
