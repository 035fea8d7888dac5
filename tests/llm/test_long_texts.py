"""Patterns over texts that are hard on them: random mixes of their marks, and very long runs. All texts are made up here."""

from __future__ import annotations

import random
import re
import time

from peerwatch.llm.personal_data import _mentions, known_data
from peerwatch.llm.secrets import known_secrets, random_tokens
from peerwatch.llm.spans import overlap_test

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_addresses_are_those_of_the_plain_patterns():
    draw = random.Random(5)
    for _ in range(20_000):
        text = "".join(draw.choices("a7.@_- é", weights=[4, 4, 4, 3, 1, 1, 1, 1], k=draw.randrange(30)))
        emails = [(0, m.start(), m.end()) for m in EMAIL.finditer(text)]
        addresses = [(1, m.start(), m.end()) for m in IP.finditer(text) if max(map(int, m[0].split("."))) <= 255]
        assert [s for s in known_data(text) if s[0] < 2] == emails + addresses, text


def test_overlaps_are_those_of_all_comparisons():
    draw = random.Random(6)
    for _ in range(2000):
        spans = [(s, s + draw.randrange(1, 9)) for s in (draw.randrange(40) for _ in range(draw.randrange(6)))]
        start = draw.randrange(40)
        end = start + draw.randrange(1, 9)
        assert overlap_test(spans)(start, end) == any(s < end and start < e for s, e in spans)


def test_very_long_runs_take_time_in_proportion():
    began = time.monotonic()
    for text in ("7" * 500_000 + ".1.1.1", "0" * 500_000 + "7.1.1.1", "a7" * 250_000, "x@ " + "a" * 500_000, "1.1.1.1 a@b.c " * 30_000):
        known = known_data(text)
        _mentions(text, known)
        random_tokens(text, known_secrets(text))
    assert known_data("0" * 5000 + "7.1.1.1") == [(1, 0, 5007)]
    assert known_data("7" * 5000 + ".1.1.1") == []
    assert time.monotonic() - began < 60
