"""Private keys in base64, however their lines are broken. All keys here are made up for the test."""

import base64
import json
import textwrap

import pytest

from ledgerlens.llm import secrets


def der(size):
    body = b"\x02\x01\x00\x30\x05\x06\x03\x2b\x65\x71\x04" + bytes([size]) + bytes(range(100, 100 + size))
    return base64.b64encode(b"\x30" + bytes([len(body)]) + body).decode()


def ssh():
    string = lambda x: len(x).to_bytes(4, "big") + x
    return base64.b64encode(b"openssh-key-v1\0" + string(b"none") * 2 + string(b"") + b"\0\0\0\1" + string(b"p" * 51)
                            + string(b"k" * 140)).decode()


@pytest.mark.parametrize("key", [der(n) for n in (34, 52, 53, 54, 59, 100)] + [ssh()])
def test_keys_are_found_in_any_layout(key):
    lines = textwrap.wrap(key, 64)
    pem = "\n".join(["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----", ""])
    escaped = json.dumps({"private_key": pem})
    for text in (key, f"key: {key} end", pem, pem.replace("\n", "\r\n"), textwrap.indent(pem, "    "), escaped, json.dumps(escaped),
                 escaped.replace("/", "\\/"), f"{'word' * 10}\n{key}\nafter"):
        (start, end), = [(start, end) for start, end, kind in secrets.find_secrets(text) if kind == "key"]
        assert text[start:].startswith(lines[0][:16]) and text[:end].endswith(key[-4:])


def test_other_base64_is_no_key():
    assert secrets.find_secrets(base64.b64encode(bytes(range(256)) * 4).decode()) == []
    assert secrets.find_secrets(der(59)[:-8]) == []
