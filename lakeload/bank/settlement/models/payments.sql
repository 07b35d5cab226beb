-- Each payment as it was last loaded. Overlapping windows put most payments in the lake twice.
SELECT id, newest.agency_code, newest.account_ref, newest.status, CAST(newest.amount AS DECIMAL(28, 2)) AS amount
FROM (
    SELECT id, max_by(struct(agency_code, account_ref, status, amount), row_loaded_ts) AS newest
    FROM {dl__core__ledger__donation_payment__dev}
    GROUP BY id
)
