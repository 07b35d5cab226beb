-- Money that moved between donors and agencies: gifts in, refunds out.
SELECT
    agency_code,
    CASE status WHEN 'SUCCESS' THEN account_ref END AS donor,
    CASE status WHEN 'SUCCESS' THEN amount END AS received,
    CASE status WHEN 'REFUNDED' THEN abs(amount) END AS refunded
FROM {payments}
WHERE status IN ('SUCCESS', 'REFUNDED') AND agency_code IS NOT NULL
