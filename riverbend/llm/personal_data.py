"""Personal data and secrets in texts.

Strict patterns find e-mail addresses, IP addresses, card numbers and
international phone numbers.  Loose patterns propose further spans, which may
overlap: local phone numbers, bank accounts, national ids and secrets.  Boosted
trees judge these by their form and context; a threshold per kind, calibrated
on examples that training did not see, selects the ones to report.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbend.llm.boosting import Trees, boost
from riverbend.llm.texts import map_texts

Span = tuple[str, int, int]  # kind, start, end

DIGIT = re.compile("[0-9]")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*\Z")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only start where no digit stands before it.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
STRICT_KINDS = ("email", "ip", "card", "phone")

# Loose patterns of the further kinds.
PROPOSALS = {
    "local_phone": re.compile(r"(?<![\w+.])\(?0?[0-9]{2,5}\)?(?:[ /.-]{1,2}[0-9]{2,5}){1,4}(?![\w])"),
    "account": re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{3,4}){2,8}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
    "national_id": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "secret": re.compile(r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{16,}"),
}
KINDS = (*STRICT_KINDS, *PROPOSALS)
# Words before a span that speak for a kind.
HINTS = {
    "local_phone": re.compile(r"tel|phone|fon|call|mobil|fax|cell", re.I),
    "account": re.compile(r"iban|account|konto|cuenta|compte|bank", re.I),
    "national_id": re.compile(r"ssn|social|national id|tax id|identity", re.I),
    "secret": re.compile(r"token|secret|passw|pwd|api|key|auth|bearer|credential", re.I),
}
CONTEXT = 24
TRAINING_EXAMPLES = 6000
# Share of right spans that a threshold must reach on the examples kept back.
PRECISION = 0.995


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Leftmost addresses: all characters of a local part that stand before each ``@`` with a domain."""
    last = 0
    for domain in DOMAIN.finditer(text):
        start = at = domain.start()
        while start > last and text[start - 1] in LOCAL_CHARS:
            start -= 1
        if start < at:
            last = domain.end()
            yield "email", start, last


def strict_spans(text: str) -> list[Span]:
    """Spans of the strict kinds, in the order of ``STRICT_KINDS``, then of their starts."""
    found = list(emails(text)) if "@" in text else []
    if not DIGIT.search(text):
        return found
    for match in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = match[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *match.span()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 8 <= sum(map(str.isdigit, match[0])) <= 15:
                found.append(("phone", *match.span()))
    return found


def proposals(text: str) -> Iterator[Span]:
    """Spans of the further kinds, many of them wrong; all hold a digit."""
    if DIGIT.search(text):
        for kind, pattern in PROPOSALS.items():
            for match in pattern.finditer(text):
                if kind != "secret" or DIGIT.search(match[0]):
                    yield kind, *match.span()


def describe(text: str, span: Span) -> list[float]:
    """Features of the form and the context of a proposed span."""
    kind, start, end = span
    value, before, after = text[start:end], text[max(0, start - CONTEXT) : start], text[end : end + 2]
    size = len(value)
    digits, upper, lower = (sum(map(test, value)) for test in (str.isdigit, str.isupper, str.islower))
    counts = [value.count(c) for c in set(value)]
    groups = re.findall("[0-9]+", value)
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:]))
    plain = value.replace(" ", "")
    remainder = int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 if kind == "account" else 0
    return [
        *(kind == k for k in PROPOSALS),
        *(size, digits, digits / size, upper / size, lower / size, changes / size),
        -sum(c / size * math.log2(c / size) for c in counts),
        *(len(groups), len(groups[0]), len(groups[-1]), max(map(len, groups))),
        *(value[0] == "(", value[0] == "0", value.count("-"), value.count("."), value.count("/"), value.count(" ")),
        remainder == 1,
        *(bool(hint.search(before)) for hint in HINTS.values()),
        before.rstrip(" \"'")[-1:] in ("=", ":"),
        before[-1:] in ('"', "'"),
        after[:1] in ('"', "'"),
    ]


def account_number(draw: random.Random) -> str:
    """An invented bank account with right check digits."""
    country, number = draw.choice(["DE", "FR", "ES", "GB", "NL"]), "".join(draw.choice("0123456789") for _ in range(18))
    check = 98 - int("".join(str(int(c, 36)) for c in f"{number}{country}00")) % 97
    joined = f"{country}{check:02d}{number}"
    return joined if draw.random() < 0.5 else " ".join(joined[i : i + 4] for i in range(0, len(joined), 4))


def example(draw: random.Random) -> tuple[str, str | None]:
    """An invented value in its context, with the kind that it is, or None for a harmless one."""
    number = lambda least, most: "".join(draw.choice("0123456789") for _ in range(draw.randint(least, most)))
    code = lambda letters, least, most: "".join(draw.choice(letters) for _ in range(draw.randint(least, most)))
    word = lambda: code("aeionrstlmdu", 2, 9)
    mixed = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    quote, equals = draw.choice(['"', '"', "'", ""]), draw.choice([" = ", "=", ": ", ":"])
    kind, value = draw.choice(
        [
            lambda: ("secret", f"{draw.choice(['token', 'api_key', 'secret', 'password', 'auth', 'AWS_KEY'])}{equals}{quote}{code(draw.choice([mixed, '0123456789abcdef']), 20, 64)}{quote}"),
            lambda: ("local_phone", f"{draw.choice(['tel', 'phone', 'call', 'Telefon', 'mobile', 'fax'])}{draw.choice([' ', ': ', '. '])}{draw.choice([f'(0{number(2, 3)}) {number(3, 4)}-{number(4, 4)}', f'0{number(2, 4)}/{number(4, 5)}', f'0{number(2, 2)} {number(2, 2)} {number(2, 2)} {number(2, 2)} {number(2, 2)}', f'{number(3, 3)}-{number(3, 3)}-{number(4, 4)}'])}"),
            lambda: ("account", f"{draw.choice(['IBAN ', 'account ', 'Konto: ', ''])}{account_number(draw)}"),
            lambda: ("national_id", f"{draw.choice(['SSN ', 'SSN: ', 'social security number ', 'tax id '])}{number(3, 3)}-{number(2, 2)}-{number(4, 4)}"),
            lambda: (None, f"{draw.choice(['', 'on ', 'of '])}20{number(2, 2)}-{number(2, 2)}-{number(2, 2)}"),
            lambda: (None, f"{number(1, 3)}.{number(3, 3)}.{number(3, 3)}{draw.choice(['', ',00'])}"),
            lambda: (None, f"{draw.choice(['part ', 'order ', 'no. ', 'ISBN ', ''])}{number(2, 5)}-{number(2, 5)}{draw.choice(['', '-' + number(1, 5)])}"),
            lambda: (None, f"{draw.choice(['', 'pages ', 'from '])}{number(2, 4)} {number(2, 4)} {number(2, 5)}"),
            lambda: (None, f"{word()}-{word()}-{word()}-{number(1, 4)}"),
            lambda: (None, f"/{word()}/{word()}/{number(1, 6)}/{word()}"),
            lambda: (None, f"{draw.choice(['', 'commit ', 'sha '])}{code('0123456789abcdef', 32, 40)}"),
            lambda: (None, f"{code('ABCDEFGHJK', 2, 2)}{number(2, 2)} {code('ABCDEFGHJK0123456789', 4, 4)} {code('ABCDEFGHJK0123456789', 4, 4)}"),
            lambda: (None, f"{number(16, 30)}"),
            lambda: (None, "=" * draw.randint(16, 40) + number(1, 2)),
        ]
    )()
    return f"{word()} {word()} {value} {word()} {word()}", kind


@lru_cache(1)
def span_judge(examples: int = TRAINING_EXAMPLES, seed: int = 11) -> tuple[Trees, dict[str, float]]:
    """Trees trained on three quarters of the examples, and the threshold of each kind from the rest."""
    draw = random.Random(seed)
    rows, labels, kinds = [], [], []
    for _ in range(examples):
        text, kind = example(draw)
        for span in proposals(text):
            rows.append(describe(text, span))
            labels.append(span[0] == kind)
            kinds.append(span[0])
    rows, labels, kinds = np.array(rows, float), np.array(labels, float), np.array(kinds)
    cut = len(rows) * 3 // 4
    trees = boost(rows[:cut], labels[:cut])
    chances, limits = trees.probabilities(rows[cut:]), {}
    for kind in PROPOSALS:
        own = kinds[cut:] == kind
        order = np.argsort(-chances[own])
        right = np.cumsum(labels[cut:][own][order]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(right >= PRECISION)
        limits[kind] = max(0.5, float(chances[own][order][good[-1]])) if len(good) else 1.1
    return trees, limits


class Taken:
    """Characters of a text that spans have taken, as sorted spans without overlap."""

    def __init__(self, spans: Iterable[Span]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted((start, end) for _, start, end in spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def add(self, start: int, end: int) -> bool:
        """Take a span, unless some of it is taken."""
        at = bisect_left(self.starts, end)
        if at and self.ends[at - 1] > start:
            return False
        self.starts.insert(at, start)
        self.ends.insert(at, end)
        return True


def further_spans(texts: Sequence[str], strict: Sequence[Iterable[Span]], trees: Trees, limits: dict[str, float]) -> list[list[Span]]:
    """Per text, the proposed spans that pass their threshold and overlap no strict or more probable one."""
    found: list[list[Span]] = [[] for _ in texts]
    proposed = [(i, span) for i, text in enumerate(texts) for span in proposals(text)]
    if not proposed:
        return found
    chances = trees.probabilities(np.array([describe(texts[i], span) for i, span in proposed], float))
    taken: dict[int, Taken] = {}
    for at in np.argsort(-chances, kind="stable"):
        i, span = proposed[at]
        if chances[at] >= limits[span[0]]:
            if i not in taken:
                taken[i] = Taken(strict[i])
            if taken[i].add(*span[1:]):
                found[i].append(span)
    return [sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])) for spans in found]


def written(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(df: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Count and list the spans of personal data in every text.

    Result: ``keep`` columns; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``,
    the spans that the strict patterns find; ``base_sha256`` of these written as
    ``kind:start:end``, joined by commas; and ``spans``, all spans in that form,
    the further kinds behind the strict ones.  Offsets count characters, ends
    are exclusive.  NULL and empty texts have no spans.
    """
    trees, limits = span_judge()

    def make():
        def run(texts: list) -> tuple:
            texts = [t or "" for t in texts]
            strict = [strict_spans(t) for t in texts]
            further = further_spans(texts, strict, trees, limits)
            counts = [[sum(s[0] == kind for s in spans) for spans in strict] for kind in STRICT_KINDS]
            digests = [sha256(written(spans).encode()).hexdigest() for spans in strict]
            return *counts, digests, [written(a + b) for a, b in zip(strict, further)]

        return run

    results = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return map_texts(df, text, keep, results, make)


def redact(text: str, spans: Iterable[Span]) -> str:
    """Put ``<kind>`` in the place of each span; of overlapping ones, the kind of the first stands for all."""
    parts, last = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= last:
            parts += [text[last:start], f"<{kind}>"]
        last = max(last, end)
    return "".join(parts) + text[last:]


def redacted_documents(df: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """``df`` with personal data taken out of its texts, and the column ``length``, if there is one, adjusted.

    NULL texts stay NULL.
    """
    trees, limits = span_judge()

    def make():
        def run(texts: list) -> tuple:
            filled = [t or "" for t in texts]
            strict = [strict_spans(t) for t in filled]
            further = further_spans(filled, strict, trees, limits)
            return ([t and redact(t, a + b) for t, a, b in zip(texts, strict, further)],)

        return run

    others = F.struct(F.lit(0).alias("no text"), *(F.col(f"`{c}`") for c in df.columns if c != text)).alias("document")
    found = map_texts(df.select(others, F.col(f"`{text}`").alias("text")), "text", ["document"], "redacted string", make)
    new = {text: F.col("redacted"), length: F.length("redacted").cast("long")}
    return found.select(*(new.get(c, F.col("document")[c]).alias(c) for c in df.columns))
