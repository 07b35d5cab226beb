"""Per-row encryption keys, AES-256-GCM encryption, tokenization and masking."""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aes_encrypt,
    arrow_udf,
    coalesce,
    concat,
    length,
    lit,
    lpad,
    regexp_extract,
    right,
    sha2,
    timestamp_micros,
    try_aes_decrypt,
    unhex,
    unix_micros,
)

KEY_BYTES = 32
NONCE_BYTES = 12

_SHA256_BLOCK_BYTES = 64
# HMAC ipad and opad bytes (RFC 2104).
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def key_id(key_text: Column, loaded_at: Column) -> Column:
    """Build a key ID from the key column value and load time, so each load of a row gets its own encryption key."""
    return concat(key_text, lit("#"), unix_micros(loaded_at).cast("string"))


def parse_key_load_time(identifier: Column) -> Column:
    """Extract the load time from a key ID, returning null if the ID is malformed."""
    return timestamp_micros(
        regexp_extract(identifier, r"#(-?[0-9]{1,17})\z", 1).try_cast("long")
    )


def random_key() -> Column:
    """Generate a 256-bit key per row from the operating system's CSPRNG, one Arrow batch at a time.

    ``rand`` and ``uuid`` are unsafe because their seed is part of the query plan. SQL can only call the JVM's
    CSPRNG row by row, behind a lock shared by all tasks on an executor. The result is nondeterministic:
    write it to storage and read it back before encrypting with it.
    """

    @arrow_udf("binary")
    def generate_keys(batch: pa.Array) -> pa.Array:
        key_material = pa.py_buffer(secrets.token_bytes(KEY_BYTES * len(batch)))
        return pa.Array.from_buffers(
            pa.binary(KEY_BYTES), len(batch), [None, key_material]
        ).cast(pa.binary())

    return generate_keys.asNondeterministic()(lit(True))


def digest(value: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``value``."""
    return unhex(sha2(value, 256))


def encrypt(
    text: Column, key: Column, aad: Column, nonce: Column | None = None
) -> Column:
    """Encrypt ``text`` to nonce (random by default) + ciphertext + 16-byte tag. Null ``aad`` is treated as ''."""
    return aes_encrypt(text, key, lit("GCM"), iv=nonce, aad=coalesce(aad, lit("")))


def try_decrypt(ciphertext: Column, key: Column, aad: Column) -> Column:
    """Decrypt ``ciphertext``, returning null if authentication fails for the given key and associated data."""
    return try_aes_decrypt(
        ciphertext, key, lit("GCM"), aad=coalesce(aad, lit(""))
    ).cast("string")


def hmac_token(text: Column, secret: str) -> Column:
    """Return a lowercase hex HMAC-SHA-256 token, usable as a join key but not reversible without ``secret``.

    The padded secret appears as a literal in the query plan, so restrict access to the job's event log.
    """
    key = secret.encode()
    if len(key) > _SHA256_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    padded_key = key.ljust(_SHA256_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key))
        for pad in (_INNER_PAD, _OUTER_PAD)
    )
    return sha2(concat(outer_key, digest(concat(inner_key, text.cast("binary")))), 256)


def create_ephemeral_tokenizer() -> Callable[[Column], Column]:
    """Return ``hmac_token`` bound to an ephemeral secret, for comparing PII values within a single job.

    An unkeyed hash is unsafe in a checkpoint: anyone who can read it can brute-force values such as phone numbers.
    """
    return partial(hmac_token, secret=secrets.token_hex(KEY_BYTES))


def mask(text: Column, visible: int = 4) -> Column:
    """Replace all but the last ``visible`` characters with '*'."""
    return lpad(right(text, lit(visible)), length(text), "*")
