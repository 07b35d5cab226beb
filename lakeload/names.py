"""Names of the metadata columns that the lake adds to loaded rows and keys."""

LOADED_AT = "row_loaded_ts"
LOAD_DATE = "load_date"
BATCH_ID = "load_batch"

KEY_ID = "key_id"
KEYSET = "keyset"
KEY_CREATED_AT = "key_created_at"

REJECT_REASON = "reject_reason"
BAD_COLUMNS = "bad_columns"
RAW_VALUES = "raw_values"

# A source column cannot be loaded under any of these names.
RESERVED_COLUMNS = frozenset(
    {LOAD_DATE, BATCH_ID, REJECT_REASON, BAD_COLUMNS, RAW_VALUES}
)
RESERVED_COLUMNS_IF_ENCRYPTED = RESERVED_COLUMNS | {KEY_ID, KEYSET}
