-- Each carrier's cancellations by reason code.
SELECT airline,
       COUNT(*) FILTER (WHERE cancellation_reason = 'A') AS reason_a,
       COUNT(*) FILTER (WHERE cancellation_reason = 'B') AS reason_b,
       COUNT(*) FILTER (WHERE cancellation_reason = 'C') AS reason_c,
       COUNT(*) FILTER (WHERE cancellation_reason = 'D') AS reason_d,
       COUNT(*) FILTER (WHERE cancellation_reason NOT IN ('A', 'B', 'C', 'D')) AS reason_other,
       COUNT(*) FILTER (WHERE cancellation_reason IS NULL) AS reason_missing,
       COUNT(*) AS cancelled_total
FROM flights WHERE cancelled = 1 GROUP BY airline
