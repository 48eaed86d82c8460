"""Secrets below encodings: repeated, wrapped, with unusual characters and in large archives."""

from __future__ import annotations

import base64
import gzip
import random

import pytest

from usagelens.llm import secrets

PLAIN = "password=made-up-for-this-test"  # made up for these tests


def spans(text):
    return [(start, end) for start, _, end, _ in secrets.find(text)]


def test_each_copy_of_an_encoded_secret_is_found():
    code = base64.b64encode(PLAIN.encode()).decode()
    text = f"{code} and {code}"
    assert spans(text) == [(0, len(code)), (len(code) + 5, len(text))]
    assert secrets.masked(text, "-") == "- and -"


def test_wrapped_base64_is_read_as_a_whole():
    plain = "some words before the secret, so that it crosses the line end: " + PLAIN
    for width, end in ((76, "\n"), (64, "\r\n"), (75, "\n  ")):
        for data in (plain.encode(), gzip.compress(plain.encode() + random.Random(1).randbytes(200).hex(" ").encode())):
            code = base64.b64encode(data).decode()
            text = end.join(code[i:i + width] for i in range(0, len(code), width))
            masked = secrets.masked(f"see {text}\nRegards", "-")
            assert len(spans(text)) == 1 and masked.endswith("-\nRegards")
            (start, stop), = spans(text)
            assert stop == len(text.rstrip("=")) if data[0] != 31 else (start, stop) == (0, len(text))


def test_base64_lines_of_equal_length_may_be_separate():
    codes = [base64.b64encode(gzip.compress(f"password=made-up-{i}".encode(), mtime=0)).decode().rstrip("=") for i in range(3)]
    assert len({len(c) for c in codes}) == 1
    text = "\n".join(codes)
    assert secrets.masked(text, "-").replace("\n", "") in ("-", "---")


@pytest.mark.parametrize("mark", ["\xa0", "\u3000", "\ufeff", "\u200d", "\0"])
def test_unusual_characters_hide_no_secret(mark):
    plain = f"{mark}some words{mark} {PLAIN}".encode()
    for data in (plain, gzip.compress(plain)):
        code = base64.b64encode(data).decode()
        assert secrets.find(code) and PLAIN not in secrets.masked(code, "-") and "-" in secrets.masked(code, "-")


def test_all_members_and_pieces_of_compressed_data_are_read(monkeypatch):
    def spans_of(data):
        code = base64.b64encode(data).decode()
        return [(end - start) / len(code) for start, end in spans(code)]

    members = gzip.compress(b"nothing here") + gzip.compress(PLAIN.encode())
    assert spans_of(members) == [1]
    assert spans_of(f"x^ is no archive {PLAIN}".encode())
    long = "é" * 40_000_000 + " "  # over 64 MB, with a two-byte character at every even place
    assert spans_of(gzip.compress(f"x{long}{PLAIN}".encode(), 1)) == [1]
    monkeypatch.setattr(secrets, "PIECE_BYTES", 100)
    for filler in range(200):
        assert spans_of(gzip.compress(f"{'. ' * filler}{PLAIN}{' .' * 90}".encode())) == [1]
