"""AES-256-GCM via the system OpenSSL, used to verify the library's ciphertext without Spark or Java."""

from __future__ import annotations

import ctypes
import ctypes.util
import os
from functools import cache

import pytest

_GET_TAG, _SET_TAG = 0x10, 0x11
_NONCE, _TAG = 12, 16


@cache
def _load_library() -> ctypes.CDLL:
    name = ctypes.util.find_library("crypto")
    if name is None:
        pytest.skip("OpenSSL is not installed")
    library = ctypes.CDLL(name)
    library.EVP_CIPHER_CTX_new.restype = library.EVP_aes_256_gcm.restype = (
        ctypes.c_void_p
    )
    return library


def encrypt(text: str | None, key: bytes, associated_data: str | None) -> bytes | None:
    """Encrypt ``text`` and return nonce + ciphertext + tag, or None if ``text`` is None."""
    if text is None:
        return None
    ssl = _load_library()
    plaintext = text.encode()
    aad = (associated_data or "").encode()
    nonce = os.urandom(_NONCE)
    context = ctypes.c_void_p(ssl.EVP_CIPHER_CTX_new())
    out_len = ctypes.byref(ctypes.c_int())
    ciphertext = ctypes.create_string_buffer(len(plaintext) + _TAG)
    tag = ctypes.create_string_buffer(_TAG)
    ssl.EVP_EncryptInit_ex(
        context, ctypes.c_void_p(ssl.EVP_aes_256_gcm()), None, key, nonce
    )
    ssl.EVP_EncryptUpdate(context, None, out_len, aad, len(aad))
    ssl.EVP_EncryptUpdate(context, ciphertext, out_len, plaintext, len(plaintext))
    ssl.EVP_EncryptFinal_ex(context, ctypes.create_string_buffer(_TAG), out_len)
    ssl.EVP_CIPHER_CTX_ctrl(context, _GET_TAG, _TAG, tag)
    ssl.EVP_CIPHER_CTX_free(context)
    return nonce + ciphertext.raw[: len(plaintext)] + tag.raw


def decrypt(
    payload: bytes | None, key: bytes, associated_data: str | None
) -> str | None:
    """Decrypt a nonce + ciphertext + tag payload. Return None if the input is invalid or authentication fails."""
    if payload is None or len(payload) < _NONCE + _TAG or len(key) != 32:
        return None
    ssl = _load_library()
    ciphertext = payload[_NONCE:-_TAG]
    aad = (associated_data or "").encode()
    context = ctypes.c_void_p(ssl.EVP_CIPHER_CTX_new())
    out_len = ctypes.byref(ctypes.c_int())
    plaintext = ctypes.create_string_buffer(len(ciphertext) + _TAG)
    ssl.EVP_DecryptInit_ex(
        context, ctypes.c_void_p(ssl.EVP_aes_256_gcm()), None, key, payload[:_NONCE]
    )
    ssl.EVP_DecryptUpdate(context, None, out_len, aad, len(aad))
    ssl.EVP_DecryptUpdate(context, plaintext, out_len, ciphertext, len(ciphertext))
    ssl.EVP_CIPHER_CTX_ctrl(context, _SET_TAG, _TAG, payload[-_TAG:])
    is_authentic = (
        ssl.EVP_DecryptFinal_ex(context, ctypes.create_string_buffer(_TAG), out_len) > 0
    )
    ssl.EVP_CIPHER_CTX_free(context)
    return plaintext.raw[: len(ciphertext)].decode() if is_authentic else None
