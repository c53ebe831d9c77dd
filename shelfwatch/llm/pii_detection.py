"""Detect personally identifiable information (PII) and credentials in text.

Each detector has a cheap prefilter regex (``hint``) that Arrow evaluates over a whole column in linear time. The
detector's exact pattern runs only on the texts that pass the prefilter.
"""

import ipaddress
import re
from collections.abc import Callable, Collection, Iterator
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Entity(NamedTuple):
    """A detected entity of type ``kind``, spanning code points ``start`` (inclusive) to ``stop`` (exclusive)."""

    start: int
    stop: int
    kind: str
    gender: str = ""
    """For a given name, the gender inferred from the person's title."""


class Detector(NamedTuple):
    """A ``find`` function and its RE2 prefilter, ``hint``, which must match every text where ``find`` has results."""

    hint: str
    find: Callable[[str], Iterator[Entity]]


# Prefixes of common access keys and tokens.
API_KEY_PREFIX = r"(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|xox[abprs]-|[sr]k_(?:live|test)_|sk-|eyJ)"
_ASSIGNMENT_OPERATOR = r"""["']?[ \t]*[:=][ \t]*"""
_PASSWORD = "password|passwd|passphrase|pwd|passwort|mot de passe|contraseña"
_PASSWORD_NAME = f"(?i:{_PASSWORD}){_ASSIGNMENT_OPERATOR}"
_SECRET_NAME = (
    f"(?i:{_PASSWORD}|secret|token|(?:api|access|secret)[_-]?key){_ASSIGNMENT_OPERATOR}"
)
# A separator ends an unquoted value only if another key=value pair follows it.
_UNQUOTED_VALUE = r"""((?:[^\s"',;&]|[,;&](?![\w.-]++=)){5,}[\w=])"""
# Common false positives: words that appear in place of a password in forms, documentation and code.
_NON_PASSWORD_WORDS = frozenset(
    """changed confirm contact correct expired forgot hidden incorrect invalid minimum missing optional password
    please required secret should string undefined""".split()
)
_PRIVATE_KEY_START = re.compile("-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----")
# Allowed between the lines of a private key: literal or escaped newlines, source code quotes, and headers.
_KEY_LINE_SEPARATOR = r"""(?:[\s"',]|\\++[nr]|\+(?=\s)|(?:Proc-Type|DEK-Info): [^\s\\]*+|(?:Version|Comment): [^\n\\]{0,99}+)*+"""
_KEY_LINE = re.compile(rf"{_KEY_LINE_SEPARATOR}(?:((?:[A-Za-z0-9+/=]|\\/)++)|-----END)")
_IBAN = re.compile(r"(?a)\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b")
_MIN_IBAN_LENGTH = 15
_LONG_KEY_LINE_LENGTH = 16
_NON_PII_IP_ADDRESSES = ("0.0.0.0", "127.0.0.1", "255.255.255.0", "255.255.255.255")
# Maps each title to the gender it implies.
_TITLES = (
    dict.fromkeys("Mrs Ms Miss Frau Mme Mlle Madame Sra Srta Señora".split(), "female")
    | dict.fromkeys("Mr Herr Monsieur Sr Señor".split(), "male")
    | dict.fromkeys("Dr Prof".split(), "")
)
_TITLE = f"(?:{'|'.join(_TITLES)})"
_CAPITAL = "[A-ZÀ-ÖØ-ÞČŁŚŠŽΆ-ΩЀ-Я]"
_NAME = rf"(?:[OD]['’]|Ma?c)?{_CAPITAL}(?:(?!{_CAPITAL})[^\W\d_])++(?!\w)"
_PARTICLE = "(?:van(?: de[nr]?)?|von(?: der)?|de la|del?|d[aiu]|bin)"
_INTRODUCTION = (
    "(?:[Mm]y name is|[Mm]ein Name ist|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]e llamo)"
)
_PHONE_LABEL = (
    r"(?i:t[eé]l|(?:t[eé]l[eé])?phone|telefon|teléfono|fax|mobile|móvil)\.?:?[ \t]*"
)


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum of a card number, which is a multiple of 10 if the number is valid."""
    return sum(
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder of an IBAN without spaces, which is 1 if the IBAN is valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def extract_digits(value: str) -> str:
    """Return only the ASCII digits of ``value``."""
    return re.sub("[^0-9]", "", value)


def _is_pii_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return value not in _NON_PII_IP_ADDRESSES and any(map(str.isdigit, value))


def _is_card_number(value: str) -> bool:
    """Check for a card number. Any 16 digits pass without the Luhn check, as a mistyped number leaks nearly as much."""
    digits = extract_digits(value)
    return len(digits) == 16 or (luhn_sum(digits) % 10 == 0 and digits[0] in "3456")


def _is_not_date(value: str) -> bool:
    """Reject dates and year ranges, which can also follow labels such as "phone"."""
    year = r"(?:1[5-9]|20)\d\d"
    return not re.fullmatch(
        rf"{year}[/-]{year}|{year}-\d\d-\d\d|\d\d?[./]\d\d?[./]{year}", value
    )


def _is_credential(value: str) -> bool:
    """Return whether an unquoted value looks like a credential rather than an ordinary word."""
    return len(value) >= 24 or bool(extract_digits(value))


def _is_password(value: str) -> bool:
    """Accept any value except known false positives and code expressions that look up a password."""
    return value.lower() not in _NON_PASSWORD_WORDS and not re.search(
        r"[(\[{]|^[$<]|[._]pass", value
    )


def _find_private_keys(text: str) -> Iterator[Entity]:
    """Yield one entity per line of a private key, so that the surrounding formatting is preserved.

    A truncated key ends at its last long line. Plain words between the BEGIN and END markers are not treated as a key.
    """
    for begin_marker in _PRIVATE_KEY_START.finditer(text):
        lines, match = [], begin_marker
        while (match := _KEY_LINE.match(text, match.end())) and match[1]:
            lines.append(match)
        if not match or all(line[1].isalpha() and line[1].islower() for line in lines):
            lines = takewhile(lambda line: len(line[1]) >= _LONG_KEY_LINE_LENGTH, lines)
        yield from (Entity(*line.span(1), "secret") for line in lines)


def _find_ibans(text: str) -> Iterator[Entity]:
    """Yield valid IBANs. A match may overrun into an uppercase word, so trim groups until the checksum passes."""
    position = 0
    while match := _IBAN.search(text, position):
        groups = match[0].split(" ")
        while (
            len(iban := "".join(groups)) >= _MIN_IBAN_LENGTH
            and iban_remainder(iban) != 1
        ):
            groups.pop()
        position = match.start() + 1
        if len(iban) >= _MIN_IBAN_LENGTH:
            position = match.start() + len(" ".join(groups))
            yield Entity(match.start(), position, "iban")


def _make_regex_detector(
    kind: str, hint: str, pattern: str, is_valid: Callable[[str], bool] = bool
) -> Detector:
    """Build a detector that reports each valid match of ``pattern``, or its last matched group if it has one."""
    regex = re.compile(pattern)

    def find(text: str) -> Iterator[Entity]:
        for match in regex.finditer(text):
            if is_valid(match[match.lastindex or 0]):
                yield Entity(*match.span(match.lastindex or 0), kind)

    return Detector(hint, find)


_PATTERN_DETECTORS = (
    _make_regex_detector(
        "email", "@", r"(?<![\w.%+-])[.%+-]*+(\w[\w.%+-]*+@(?:[\w-]++\.)+[^\W\d_]{2,})"
    ),
    _make_regex_detector(
        "secret",
        _SECRET_NAME + "[\"']",
        _SECRET_NAME + r"""(?:"([^"\s]{6,}+)"|'([^'\s]{6,}+)')""",
    ),
    _make_regex_detector(
        "secret", _SECRET_NAME, _SECRET_NAME + _UNQUOTED_VALUE, _is_credential
    ),
    _make_regex_detector(
        "secret", _PASSWORD_NAME, _PASSWORD_NAME + _UNQUOTED_VALUE, _is_password
    ),
    _make_regex_detector(
        "secret",
        "Bearer |: Basic ",
        r"(?a)\b(?:Bearer|Authorization: Basic) ([\w.~+/-]{11,}\w)",
        _is_credential,
    ),
    _make_regex_detector("secret", "://[^/]*@", r"://[^\s/:@]*+:([^\s/?#@]++)@"),
    _make_regex_detector(
        "secret",
        API_KEY_PREFIX + r"[\w-]{16}",
        rf"(?a)(?<![\w-])(?:A[KS]IA[A-Z0-9]{{16}}\b|{API_KEY_PREFIX}(?=[\w-]*\d)[\w-]{{16,}}+(?:\.[\w-]{{10,}}+)*+)",
    ),
    Detector("PRIVATE KEY", _find_private_keys),
    Detector(r"[A-Z]{2}\d\d", _find_ibans),
    _make_regex_detector(
        "card",
        r"\d{4}[ -]?\d{4}",
        r"(?a)(?<!\w)(?<!\d[.,])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})\b",
        _is_card_number,
    ),
    _make_regex_detector(
        "ssn", r"\d{3}-\d\d-\d{4}", r"(?a)(?<![\w-])\d{3}-\d\d-\d{4}\b(?!-\d)"
    ),
    _make_regex_detector(
        "ipv4",
        r"\d\.\d+\.\d+\.\d",
        r"(?a)(?<!\w)(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}\b(?!\.\d)",
        _is_pii_ip_address,
    ),
    _make_regex_detector(
        "ipv6",
        "[0-9A-Fa-f]:[0-9A-Fa-f]*:",
        r"(?ai)(?<![\w:])[\da-f]{4}(?::[\da-f]{0,4}){1,6}:[\da-f]{1,4}\b",
        _is_pii_ip_address,
    ),
    _make_regex_detector(
        "mac",
        "(?:[:-][0-9A-Fa-f]{2}){5}",
        r"(?ai)(?<![\w:-])[\da-f]{2}(?:(?::[\da-f]{2}){5}|(?:-[\da-f]{2}){5})\b(?![:-]\w)",
        lambda value: any(map(str.isalpha, value)),
    ),
    _make_regex_detector(
        "phone",
        _PHONE_LABEL + "[0-9]",
        rf"\b{_PHONE_LABEL}([0-9](?:[ ./-]?[0-9]){{6,14}})\b",
        _is_not_date,
    ),
    _make_regex_detector(
        "phone",
        r"[+(]\d|\d\d[ ./-]\d\d",
        r"""(?ax) (?<![\w+]) (?<!\d[.-]) (?:
            (?:\+?1[ .-]?)? (?:\(\d{3}\)[ .-]?|\d{3}[ .-]) \d{3}[ .-]\d{4}
            | \+\d{1,3} (?:[ .-]?\(\d{1,4}\))? (?:[ .-]?\d){6,12}
            | 0\d(?:[ .]\d\d){4}
            | (?:0\d{2,4}[ /-]|\(0\d{1,4}\)[ ]?) \d{3,4}[ ]?\d{3,4}
        ) \b""",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
)


def build_detectors(given_names: Collection[str]) -> tuple[Detector, ...]:
    """Build all detectors in priority order. If two match the same span, the earlier one determines its kind."""
    known_names = frozenset(given_names)
    given_name = (
        "(?:" + "|".join([*map(re.escape, sorted(known_names)), r"[^\s\S]"]) + ")"
    )
    name_part = rf"(?:{_CAPITAL}\. ){{0,3}}(?!{_TITLE}\b){_NAME}(?:-{_NAME})?"
    full_name_regex = re.compile(
        rf"(?<![\w-])(?:((?:{_TITLE}\.? ){{1,3}})|{_INTRODUCTION} |(?={given_name}[ -](?:{_PARTICLE} )?{name_part}))"
        rf"((?:{given_name}[ -]){{0,3}}(?:{_PARTICLE} )?{name_part}(?: {name_part})?)"
    )
    name_word_regex = re.compile(
        rf"(?<!\w)(?:{_NAME}|(?:[OD]['’])?{_CAPITAL}{{3,}}+(?!\w))"
    )

    def find_person_names(text: str) -> Iterator[Entity]:
        """Find names that follow a title or an introductory phrase, or that start with a known given name.

        Each word of such a name is then matched throughout the text, including in uppercase. A word is classified as a
        given name if it is in ``given_names``, or if it only appears at the start of multi-part names.
        """
        genders, non_leading_words = {}, set()
        for titles, name in full_name_regex.findall(text):
            gender = max(map(_TITLES.get, re.findall(r"\w+", titles)), default="")
            leading_words = (
                name_word_regex.findall(name.partition(" ")[0]) if " " in name else []
            )
            for word in name_word_regex.findall(name):
                genders[word] = genders.get(word) or gender
                if word not in leading_words:
                    non_leading_words.add(word)
        family_names = non_leading_words - known_names
        kinds = {
            word: (
                ("family_name",)
                if word in family_names
                else ("given_name", genders[word])
            )
            for word in genders
        }
        kinds |= {word.upper(): kind for word, kind in kinds.items()}
        for match in name_word_regex.finditer(text) if kinds else ():
            if match[0] in kinds:
                yield Entity(*match.span(), *kinds[match[0]])

    hint = (
        rf"(?:{_TITLE}\.?|{_INTRODUCTION}|{given_name})[ -](?:{_PARTICLE} )?{_CAPITAL}"
    )
    return *_PATTERN_DETECTORS, Detector(hint, find_person_names)


def detect_entities(
    texts: pa.Array, detectors: Collection[Detector]
) -> dict[int, list[Entity]]:
    """Return the entities in text order, keyed by row index. Rows without entities are omitted.

    Overlaps are resolved by keeping the entity that starts first, or the longer one on ties.
    """
    entities_by_row: dict[int, list[Entity]] = {}
    for detector in detectors:
        candidate_mask = pc.match_substring_regex(texts, detector.hint).fill_null(False)
        for row in np.flatnonzero(candidate_mask).tolist():
            if entities := list(detector.find(texts[row].as_py())):
                entities_by_row.setdefault(row, []).extend(entities)
    return {
        row: list(_remove_overlaps(entities))
        for row, entities in entities_by_row.items()
    }


def _remove_overlaps(entities: list[Entity]) -> Iterator[Entity]:
    previous_stop = 0
    for entity in sorted(entities, key=lambda entity: (entity.start, -entity.stop)):
        if entity.start >= previous_stop:
            previous_stop = entity.stop
            yield entity
