"""Labelled examples for the scanners of secrets and personal data.

The fixed rules find the plain forms, so models that learned from the rules alone would
find nothing new. Here details in other forms are made up and put into texts of
the corpus, beside harmless text that looks like them. None of them is real.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Beginnings of documents that examples are put into, and their length.
MAX_CONTEXTS, CONTEXT_CHARS = 3000, 300
LETTERS = string.ascii_letters + string.digits
WORDS = "report final draft summer release notes order account update image large small index parse value result page city".split()


class Example(NamedTuple):
    """A text, the stretch in question, and whether that is a real finding."""

    text: str
    start: int
    end: int
    real: bool


def characters(rng: random.Random, n: int, alphabet: str = LETTERS) -> str:
    return "".join(rng.choices(alphabet, k=n))


def digits(rng: random.Random, pattern: str) -> str:
    """``pattern`` with every 9 replaced by some digit."""
    return "".join(rng.choice(string.digits) if c == "9" else c for c in pattern)


def secret(rng: random.Random) -> tuple[str, str]:
    """A key and the words before it, in a form without an assignment to a telling name."""
    key = rng.choice(["", "", "ghp_", "sk_live_", "glpat-", "xoxb-"]) + characters(rng, rng.choice([24, 32, 40, 64, 88, 200]), LETTERS + rng.choice(["", "+/", "_-"]))
    return rng.choice(["", "", "key ", "Bearer ", "the key is ", "export KEY=", "login with ", "-u admin:"]), key


def no_secret(rng: random.Random) -> tuple[str, str]:
    """A long token that gives nothing away: a name, a path, an identifier or a number."""
    words = rng.choices(WORDS, k=rng.randint(3, 8))
    token = rng.choice(["-".join(words), "_".join(words), "/".join(words), words[0] + "".join(w.title() for w in words[1:])])
    number = digits(rng, rng.choice(["9", "99", "9999", "2099-99-99"]))
    plain = rng.choice([f"{token}-{number}", f"{number}/{token}", token + number, digits(rng, "9" * rng.randint(16, 24)),
                        characters(rng, 8, "0123456789abcdef") + digits(rng, "-9999-4999-8999-") + characters(rng, 12, "0123456789abcdef")])
    return rng.choice(["", "", "see ", "file ", "in ", "id "]), plain.ljust(16, "0")


def detail(rng: random.Random) -> tuple[str, str]:
    """A phone number without a plus, or an e-mail address written for people."""
    user, host = characters(rng, rng.randint(3, 9), string.ascii_lowercase), rng.choice(WORDS)
    return rng.choice(["", "", "call ", "Tel. ", "contact "]), rng.choice([
        digits(rng, rng.choice(["(999) 999-9999", "999-999-9999", "999.999.9999", "1 (999) 999-9999", "099 999 99 99", "0099 99 999 9999"])),
        f"{user}{rng.choice(['[at]', ' (at) ', ' [at] '])}{host}.example.com"])


def no_detail(rng: random.Random) -> tuple[str, str]:
    """Digits that belong to nobody: dates, versions, order and book numbers."""
    return rng.choice(["", "", "No. ", "on ", "order ", "version ", "ISBN "]), digits(rng, rng.choice([
        "2099-09-19 09:99", "2099-09-19", "99999999", "9999999999999999", "978-9-99-999999-9", "9.99.99999", "99 999 999", "2099.09.19.99", "99999-99999999"]))


def contexts(docs: DataFrame, n: int = MAX_CONTEXTS) -> list[str]:
    """Beginnings of at most ``n`` documents, different ones, picked by hash."""
    text = F.substring("text", 1, CONTEXT_CHARS)
    picked = docs.where(F.length(F.trim("text")) > 0).groupBy(F.xxhash64(text).alias("h")).agg(F.min(text).alias("text")).orderBy("h").limit(n)
    return [row.text for row in picked.collect()]


def made_up(texts: list[str], real: Callable, harmless: Callable, seed: int = 5) -> list[Example]:
    """One example in each text, at the end of some word; every second one is real."""
    rng, found = random.Random(seed), []
    for number, text in enumerate(texts):
        words = text.split(" ")
        at = rng.randint(0, len(words))
        lead, own = (real, harmless)[number % 2](rng)
        before = " ".join([*words[:at], lead]) if at else lead
        found.append(Example(f"{before}{own} {' '.join(words[at:])}", len(before), len(before) + len(own), number % 2 == 0))
    return found
