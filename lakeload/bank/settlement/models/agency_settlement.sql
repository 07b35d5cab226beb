-- What the bank owes each agency.
SELECT
    agency_code,
    count(DISTINCT donor) AS donors,
    CAST(zeroifnull(sum(received)) AS DECIMAL(28, 2)) AS total_received,
    CAST(zeroifnull(sum(refunded)) AS DECIMAL(28, 2)) AS total_refunded,
    CAST(total_received - total_refunded AS DECIMAL(28, 2)) AS payable
FROM {agency_movements}
GROUP BY agency_code
